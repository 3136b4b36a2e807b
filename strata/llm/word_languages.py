"""Language of every word in mixed texts, by a linear-chain conditional random field.

A word scores for each language by hashed features: its affixes and inner n-grams of
2 to 4 bytes (a word includes the spaces around it, so affixes are the n-grams that hold
one) and the word itself as a lexicon entry. Learned transitions tie neighbours together,
and forward-backward gives each word's chance of each language. Texts are labelled in
chains of ``CHAIN`` words, all of a batch at once. In scripts that are written without
spaces, each character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from strata.llm import textmath

CHAIN = 64
_SLOTS = 1 << 17
_ORDERS = (2, 3, 4)
_BATCH_TEXTS = 50
_CACHED_WORDS = 150_000
UNKNOWN = "und"
#: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


@dataclass
class Model:
    """``weights``: feature slot by language; ``moves``: log weight from language to language."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, and single characters where a script has no spaces."""
    text = (text or "").lower()
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", text)
    return text.encode("utf-8", "replace").split()


def features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots of words, the number of the word each belongs to, and which words have letters.

    Slots are in word order per kind. Bytes outside ASCII count as letters.
    """
    raw = np.frombuffer(b" ".join(words), np.uint8)
    data = np.full(len(raw) + 2, 32, np.uint8)
    data[1:-1] = raw
    starts, ends = textmath.word_spans(data)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    space = data == 32
    word_at = np.cumsum(np.bincount(np.maximum(starts - 1, 0), minlength=len(data))) - 1  # the space before a word is its own
    slots, owners = [textmath.hashes_of(data, starts, ends)], [np.arange(len(starts))]
    gram = data.astype(np.uint64)
    for order in range(2, max(_ORDERS) + 1):
        gram = gram[:-1] * np.uint64(257) + data[order - 1 :]
        inner = np.ones(len(gram), bool) if order == 2 else inner[:-1] & ~space[order - 2 : -1]
        if order in _ORDERS:
            at = np.flatnonzero(inner)
            at = at[~(space[at] & space[at + 1])]
            slots.append(textmath.mix(gram[at] + np.uint64(order << 40)))
            owners.append(word_at[at])
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    seen = np.concatenate([[0], np.cumsum(letter)])
    return (np.concatenate(slots) & np.uint64(_SLOTS - 1)).astype(np.int64), np.concatenate(owners), seen[ends] > seen[starts]


def _scores(weights: np.ndarray, slots: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
    """Sum of feature weights per word and language."""
    return np.stack([np.bincount(owners, weights[:, k][slots], words) for k in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances per word for chains of shape (chain, word, language), and the messages they come from.

    The messages are what each word knows from those up to it, and from itself and those after it.
    """
    local, step = np.exp(scores - scores.max(axis=2, keepdims=True)) + 1e-30, np.exp(moves)
    ahead, after = np.empty_like(local), local.copy()
    ahead[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        state = local[:, t] * (ahead[:, t - 1] @ step)
        ahead[:, t] = state / state.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        state = after[:, t + 1] @ step.T
        after[:, t] *= state / state.sum(axis=1, keepdims=True)
    chance = ahead * after / local
    return chance / chance.sum(axis=2, keepdims=True), ahead, after


def move_counts(ahead: np.ndarray, after: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of moves from language to language."""
    size = len(moves)
    left, right, step = ahead[:, :-1].reshape(-1, size), after[:, 1:].reshape(-1, size), np.exp(moves)
    return (left / ((left @ step) * right).sum(axis=1, keepdims=True)).T @ right * step


def fit(texts: Sequence[str], labels: Sequence[str], words_each: int = 96, epochs: int = 4, seed: int = 0) -> Model:
    """Learn feature and transition weights from texts in one language each.

    Up to ``words_each`` words of a text are used, in stretches of 16 from random places all over it. A
    text that is shorter than a stretch is repeated until it fills one.
    Mixed chains are made by joining stretches of 16 words from different texts half of the time, so
    that the transitions see languages change.
    """
    languages = sorted(set(labels))
    rng, stretch = np.random.default_rng(seed), 16
    pieces, said, base = [], [], 0
    slots, owners = [], []
    for text, label in zip(texts, labels):
        words = words_of(text)
        if words:
            words *= -(-stretch // len(words)) if len(words) < stretch else 1
            taken = max(1, min(words_each, len(words) + stretch - 1) // stretch)
            places = ((np.arange(taken) + rng.random(taken)) / taken * (len(words) - stretch + 1)).astype(int)
            words, size = [w for i in places for w in words[i : i + stretch]], taken * stretch
            found, owner, _ = features(words)
            slots.append(found)
            owners.append(owner + base)
            pieces += [range(base + i, base + i + stretch) for i in range(0, size, stretch)]
            said += [languages.index(label)] * size
            base += size
    model = Model(languages, np.zeros((_SLOTS, len(languages))), np.zeros((len(languages),) * 2))
    per_chain = CHAIN // stretch
    if not pieces or len(languages) < 2:
        return model
    slots, owners, said = np.concatenate(slots), np.concatenate(owners), np.array(said)
    by_word = np.argsort(owners, kind="stable")
    slots, owners = slots[by_word], owners[by_word]
    first = np.searchsorted(owners, np.arange(base + 1))
    pieces = np.array(pieces)
    grown, grown_moves = np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1.0)
    for _ in range(epochs):
        order = np.resize(np.arange(len(pieces)), (-(-len(pieces) // per_chain), per_chain))  # the last chain is filled up from the start
        mixed = rng.random(len(order)) < 0.5
        order[mixed] = rng.permutation(order[mixed].ravel()).reshape(-1, per_chain)
        for chains in np.array_split(rng.permutation(order), max(1, len(order) // 256)):
            words = pieces[chains].reshape(len(chains), CHAIN)
            flat = words.ravel()
            counts = first[flat + 1] - first[flat]
            which = np.repeat(np.arange(len(flat)), counts)
            used = slots[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[flat], counts)]
            chance, ahead, after = forward_backward(_scores(model.weights, used, which, len(flat)).reshape(*words.shape, -1), model.moves)
            pairs = move_counts(ahead, after, model.moves)
            truth = said[words]
            wrong = (np.eye(len(languages))[truth] - chance).reshape(len(flat), -1)
            slope = np.stack([np.bincount(used, wrong[:, k][which], _SLOTS) for k in range(len(languages))], axis=1)
            grown += slope**2
            model.weights += 0.1 * slope / np.sqrt(grown)
            seen = np.bincount((truth[:, :-1] * len(languages) + truth[:, 1:]).ravel(), minlength=len(languages) ** 2).reshape(pairs.shape)
            grown_moves += (seen - pairs) ** 2
            model.moves += 0.3 * (seen - pairs) / np.sqrt(grown_moves)
    return model


class Labeller:
    """Labels words with a model; scores of some of the distinct words are remembered."""

    def __init__(self, model: Model):
        self.model, self._known = model, {}
        self._table = np.zeros((1, len(model.languages) + 1))  # scores, then whether the word has letters

    def _rows(self, words: list[bytes]) -> list[int]:
        known = self._known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            if len(known) > _CACHED_WORDS:
                known.clear()
                self._table, new = self._table[:1], list(dict.fromkeys(words))
            slots, owners, letters = features(new)
            known.update(zip(new, range(len(self._table), len(self._table) + len(new))))
            self._table = np.concatenate([self._table, np.column_stack([_scores(self.model.weights, slots, owners, len(new)), letters])])
        return [known[w] for w in words]

    def label(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text: chances per word and language, and which words have letters."""
        words = [words_of(t) for t in texts]
        rows = np.array(self._rows(list(chain.from_iterable(words))), np.int64)
        ends = np.cumsum([len(w) for w in words])
        # Every text begins a chain; what pads its last one has no say.
        base = np.cumsum([0, *(-(-len(w) // CHAIN) for w in words)]) * CHAIN
        placed = np.zeros(base[-1], np.int64)
        for start, end, size in zip(base, ends, map(len, words)):
            placed[start : start + size] = rows[end - size : end]
        found = self._table[placed]
        if not len(found):
            return [(np.empty((0, len(self.model.languages))), np.empty(0, bool)) for _ in texts]
        chance = forward_backward(found[:, :-1].reshape(-1, CHAIN, len(self.model.languages)), self.model.moves)[0].reshape(len(found), -1)
        return [(chance[b : b + len(w)], found[b : b + len(w), -1] > 0) for b, w in zip(base, words)]

    def languages(self, texts: Sequence[str | None]) -> Iterator[tuple[str, float]]:
        """The main language of each text and its mean chance."""
        if not self.model.languages:
            yield from ((UNKNOWN, 0.0) for _ in texts)
            return
        for text, (chance, letters) in zip(texts, self.label(texts)):
            if letters.any() and (text.isascii() or any(c.isalpha() for c in text)):
                mean = chance[letters].mean(axis=0)
                yield self.model.languages[int(mean.argmax())], float(min(1.0, mean.max()))
            else:
                yield UNKNOWN, 0.0


def train(labelled: DataFrame, texts_each: int = 500) -> Model:
    """Fit on ``text`` and ``lang``: up to ``texts_each`` different texts of every language, those with the lowest hashes.

    A language with fewer texts is learned from all of them. NULLs are left out.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("pick")).where("text is not null and lang is not null")
    # About twice as many as needed go on to be ranked, so that a language with most of the texts isn't ordered as a whole.
    shares = rows.groupBy("lang").agg((F.lit(2.0 * texts_each + 100) / F.approx_count_distinct("pick")).alias("share"))
    near = rows.join(F.broadcast(shares), "lang").where(F.col("pick") / F.lit(2.0**64) + 0.5 <= F.col("share"))
    ranked = near.groupBy("lang", "pick").agg(F.min("text").alias("text")).withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
    chosen = ranked.where(F.col("n") <= texts_each).orderBy("pick", "lang").select("text", "lang").collect()
    return fit([r["text"] for r in chosen], [r["lang"] for r in chosen])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (``text``; other columns stay, those of these names are replaced).

    The language with the highest mean chance over the words with letters, and that mean. NULL texts and
    texts without letters are "und" with score 0, as is everything if the model knows no language.
    """
    small = Model(model.languages, model.weights.astype(np.float32), model.moves)
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(small)
        for part in parts:
            # Sent back in small pieces, as they hold the texts.
            for first in range(0, part.num_rows, _BATCH_TEXTS):
                piece = part.slice(first, _BATCH_TEXTS)
                langs, scores = zip(*labeller.languages(piece.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)
