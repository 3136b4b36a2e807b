"""Token counts of whole texts for a byte-pair vocabulary of pieces, by merging arrays.

A text is cut into words that no piece crosses. Words that a process hasn't met are laid out as
one ragged array of symbols. In every step each word's lowest-ranked pair is merged, in all words
at once, until no pair is in the vocabulary. What is left are the tokens, so they are only counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_WORDS = re.compile(r" *[^ \n]+| +|\n")
_CUT = re.compile(r"(?<=\S) ")
_NONE = np.iinfo(np.int32).max
#: Characters of the words that a process remembers with their counts.
_KNOWN_SIZE = 5_000_000
#: Symbols merged at once, and the longest word merged by arrays: a step costs a pass over the word.
_SYMBOLS_AT_ONCE, _LONGEST_WORD = 1_000_000, 5_000


def sections(text: str, size: int = 1 << 21) -> Iterator[str]:
    """A text in parts of about ``size`` characters, each later one starting at a space after a word."""
    start = 0
    while cut := _CUT.search(text, start + size):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceCounter:
    """Counts tokens as the sentencepiece library does for a BPE model with byte fallback.

    The model must write a space before each text, keep all other spaces, and have no piece in which a
    space follows another character or that holds a line feed. Such models are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._library = model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
        scores = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
        if any(re.search(r"[^ ] |\n", piece) for piece in scores) or model.encode("a  a", out_type=str)[:1] != ["▁a"]:
            raise ValueError("pieces of this model may cross the spaces between words")
        pieces = {piece: i for i, piece in enumerate(scores)}
        # Equal scores share a rank; among them the leftmost pair is merged first.
        rank = np.unique(-np.array(list(scores.values())), return_inverse=True)[1].astype(np.int32)
        self._symbol = np.full(0x110000, len(pieces), np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        pairs, early = {}, np.zeros(len(pieces), bool)
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                left, right = pieces.get(piece[:k]), pieces.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
                    for part in (left, right):
                        early[part] |= rank[part] >= rank[i]
        self._keys = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[key] for key in self._keys.tolist()], np.int32)
        self._ranks = rank[self._merged]
        #: Pieces that may be merged on before the next equal pair is: of their pairs only the leftmost is taken in a step.
        self._early = early
        self._known: dict[str, int] = {}
        self._known_size = 0

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of every pair in the table of pairs, and its rank."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return at, np.where(self._keys[at] == key, self._ranks[at], _NONE)

    def merged_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word (one or more characters, spaces in front)."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._symbol[codes]
        # A character outside the vocabulary becomes a token for each of its bytes, and merges with nothing.
        n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        counts = np.bincount(word, np.where(symbols == len(self._early), n_bytes, 1), len(words)).astype(np.int64)

        rank = np.full(len(symbols), _NONE, np.int32)  # of each symbol with the next one of its word
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._find(symbols[inner], symbols[inner + 1])[1]
        while True:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts) if len(starts) else np.empty(0, np.int32)
            sizes = np.diff(starts, append=len(word))
            if (lowest == _NONE).any():
                going = np.repeat(lowest != _NONE, sizes)
                symbols, word, rank = symbols[going], word[going], rank[going]
                lowest, sizes = lowest[lowest != _NONE], sizes[lowest != _NONE]
            if not len(word):
                return counts
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            piece = self._merged[self._find(symbols[at], symbols[at + 1])[0]]
            # Of pairs that overlap, every second one is merged, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            odd = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 1
            leftmost = np.diff(word[at], prepend=-1) != 0
            first_early = np.repeat(self._early[piece[leftmost]], np.diff(np.flatnonzero(leftmost), append=len(at)))
            taken = leftmost | ~(odd | first_early)
            at, piece = at[taken], piece[taken]

            counts -= np.bincount(word[at], minlength=len(counts))
            symbols[at] = piece
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            place = at - np.arange(len(at))
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            changed = np.unique(np.concatenate([place, place[place > 0] - 1]))
            last = np.append(word[1:] != word[:-1], True)[changed]
            rank[changed[last]] = _NONE
            changed = changed[~last]
            rank[changed] = self._find(symbols[changed], symbols[changed + 1])[1]

    def _learn(self, words: set[str]) -> None:
        """Count words that aren't known yet."""
        part, size = [], 0
        for word in chain(words, [None]):
            if part and (word is None or size > _SYMBOLS_AT_ONCE):
                self._known.update(zip(part, self.merged_counts(part).tolist()))
                part, size = [], 0
            if word is None:
                break
            self._known_size += len(word)
            if len(word) > _LONGEST_WORD:
                # The library puts a space before the text; a word without one follows a line feed.
                self._known[word] = len(self._library.encode(word[1:])) if word[0] == " " else len(self._library.encode("\n" + word)) - 2
            else:
                part.append(word)
                size += len(word)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of every whole text; none for NULL and empty texts."""
        totals, held, size = [0] * len(texts), [], 0
        parts = ((i, part) for i, text in enumerate(texts) if text for part in sections(" " + text.replace("▁", " ")))
        for i, part in chain(parts, [(None, "")]):
            held.append((i, _WORDS.findall(part)))
            size += len(part)
            if i is None or size > _SYMBOLS_AT_ONCE:
                self._learn(set().union(*(words for _, words in held)) - self._known.keys())
                for j, words in held:
                    if j is not None:
                        totals[j] += sum(map(self._known.__getitem__, words))
                held, size = [], 0
                if self._known_size > _KNOWN_SIZE:
                    self._known, self._known_size = {}, 0
        return totals


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The counter of this process for a model file."""
    return PieceCounter(path)


def token_counts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), the tokens that ``model`` makes of every whole text, to all rows.

    No begin or end token is counted, and strings such as ``</s>`` in a text are plain text. NULL and
    empty texts have 0 tokens. Rows stay as they are, repeated ones too; a column that is called
    ``n_tokens`` already is replaced.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = piece_counter(model).count(part.columns[-1].to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(counts, pa.int64())], names=[*kept, "n_tokens"])

    kept = [name for name in docs.columns if name.lower() != "n_tokens"]
    schema = docs.select(*kept).schema.add("n_tokens", "long")
    unused = "_" + max(docs.columns, key=len)
    return docs.select(*kept, docs[text].alias(unused)).mapInArrow(run, schema)
