"""How two tokenizers cut the same texts: groups of tokens with equal bytes, and how often their ids meet.

Where one token of A and one of B cover the same bytes, the pair follows from A's id alone. Such groups are counted
in an array as long as A's vocabulary. Only links of the other groups are counted as pairs in a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.token_counts import sections
from strata.session import stored

#: How byte-level vocabularies of this kind split texts before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass
class Alignment:
    """One text as both tokenizers cut it. A link is a token of A and one of B whose bytes overlap, by their places."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    single: np.ndarray  # of each link, whether it is the only one of its group


def align(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Group two tokenizations of the same bytes, given the ids and the sizes of their tokens in bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    marks = np.zeros(a_ends[-1] + 1, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] |= 2
    # Between two neighbouring ends lie one token of A and one of B: a link.
    marks = marks[marks > 0]
    a_last, b_last, last = marks != 2, marks != 1, marks == 3
    before = lambda ended: np.cumsum(ended) - ended
    group = before(last)
    return Alignment(a, b, group[a_last], group[b_last], before(a_last), before(b_last), last & np.append(True, last[:-1]))


class TokenizerPair:
    """A byte-level BPE (``.json``) as A and a sentencepiece model with byte fallback as B."""

    def __init__(self, a_path: str, b_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        letters = _byte_letters()
        with open(a_path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["id"] for token in described["added_tokens"]}
        known = {i: bytes(letters[c] for c in piece) for piece, i in described["model"]["vocab"].items() if i not in special}
        self.a_bytes = [known.get(i, b"") for i in range(max(known.keys() | special) + 1)]
        self._a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks={piece: i for i, piece in known.items()}, special_tokens={})
        self._a_slow = Tokenizer.from_file(a_path)
        self._a_slow.encode_special_tokens = True
        self._b = model = SentencePieceProcessor(model_file=b_path)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, side)), np.int64) for side in (self.a_bytes, self.b_bytes))

        #: For every id of A the id of B with the same bytes, or -1. Bytes come before pieces in B, and B prefers pieces.
        by_bytes = {piece: i for i, piece in enumerate(self.b_bytes) if not (model.is_control(i) or model.is_unknown(i))}
        self.same = np.array([by_bytes.get(piece, -1) for piece in self.a_bytes], np.int64)
        ends = lambda side, last: [b"%d%s" % (i, end) for end in (b",", last) for i in range(len(side))]
        self._written = np.array(ends(self.a_bytes, b"|") + ends(self.b_bytes, b";"), object)

    def _a_ids(self, text: str) -> np.ndarray:
        try:
            return self._a.encode_to_numpy(text).astype(np.int64)
        except ValueError:  # the faster library gives up on about a million spaces in a row
            return np.array(self._a_slow.encode(text, add_special_tokens=False).ids, np.int64)

    def section(self, text: str) -> Alignment | None:
        """Align a part of a text that starts with a space; None if either side's tokens spell something else."""
        a, b = self._a_ids(text), np.array(self._b.encode(text[1:]), np.int64)
        data = text.encode()
        a_sizes = self._a_sizes[a]
        # A spells every text as it is; B may write other characters.
        if a_sizes.sum() != len(data) or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            return None
        return align(a, b, a_sizes, self._b_sizes[b])

    def written_groups(self, found: Alignment) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3;``."""
        last = lambda group: np.append(group[1:] != group[:-1], True)
        until = lambda group: np.cumsum(np.bincount(group))  # tokens up to the end of each group
        order = np.empty(len(found.a) + len(found.b), np.int64)
        order[np.arange(len(found.a)) + np.append(0, until(found.b_group))[found.a_group]] = found.a + len(self.a_bytes) * last(found.a_group)
        order[np.arange(len(found.b)) + until(found.a_group)[found.b_group]] = 2 * len(self.a_bytes) + found.b + len(self.b_bytes) * last(found.b_group)
        return b"".join(self._written[order].tolist())


@lru_cache(maxsize=1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """The tokenizers of this process for two files."""
    return TokenizerPair(a_path, b_path)


def _tally(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(values), return_counts=True) if values else (np.empty(0, np.int64),) * 2


def _aligned_text(pair: TokenizerPair, text: str | None) -> tuple:
    """Sizes and digest of one whole text, then ids of A in plain groups, pairs in other ones, and how often each comes."""
    sizes, digest, same, others = np.zeros(4, np.int64), hashlib.sha256(), [], []
    written = b""
    for part in sections(" " + text) if text else ():
        found = pair.section(part)
        if found is None:
            sizes[:], written, same, others = 0, b"", [], []
            break
        a, b = found.a[found.link_a], found.b[found.link_b]
        plain = found.single & (pair.same[a] == b)
        same.append(a[plain])
        others.append(a[~plain] << 32 | b[~plain])
        digest.update(written)
        written = pair.written_groups(found)
        sizes += [len(found.a), len(found.b), found.a_group[-1] + 1, len(a)]
    digest.update(written[:-1])
    return (*sizes.tolist(), digest.hexdigest() if written else "", *_tally(same), *_tally(others))


def aligned_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Cut every whole text with both tokenizers and store how the cuts fit.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Returns a row per document, repeated ones
    too: ``row``, ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256``, then ``same``
    (ids of A in groups of one token each with equal bytes) and ``others`` (pairs of ids in all other links), both with their
    number of links. A text that is NULL, empty or changed by a tokenizer has no tokens: zeros and ``''``.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_path, b_path)
        for part in parts:
            for start in range(0, len(part), 500):
                rows = part.slice(start, 500)
                columns = list(zip(*(_aligned_text(pair, text) for text in rows.column("text").to_pylist())))
                lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, column)], dtype=np.int32), np.concatenate(column).astype(np.int64)) for column in columns[5:]]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], *[pa.array(column, pa.int64()) for column in columns[:4]], pa.array(columns[4]), *lists], names=names)

    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same", "same_links", "others", "other_links"]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, ["long", docs.schema["doc_id"].dataType.simpleString(), *["long"] * 4, "string", *["array<long>"] * 4]))
    return stored(numbered.mapInArrow(run, schema), "aligned-texts")


def pair_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How many links of all texts hold each pair of ids: ``a``, ``b``, ``links``, and ``best`` if no other id of A has more with that ``b``."""

    def vector(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = tokenizer_pair(a_path, b_path).same
        links = np.zeros(len(same), np.int64)
        for part in parts:
            np.add.at(links, part.column("same").flatten().to_numpy(), part.column("same_links").flatten().to_numpy())
        used = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, same[used], links[used])], names=["a", "b", "links"])

    plain = aligned.select("same", "same_links").mapInArrow(vector, "a long, b long, links long")
    others = aligned.select(F.explode(F.arrays_zip("others", "other_links")).alias("o")).groupBy("o.others").agg(F.sum("o.other_links").alias("links"))
    others = others.select(F.shiftright("others", 32).alias("a"), F.col("others").bitwiseAND(F.lit((1 << 32) - 1)).alias("b"), "links")
    totals = plain.unionByName(others).groupBy("a", "b").agg(F.sum("links").alias("links"))
    # At most one row for each id of B.
    most = totals.groupBy("b").agg(F.max("links").alias("most"))
    return stored(totals.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best")), "pair-counts")


def with_pair_counts(aligned: DataFrame, pairs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Add to every text ``n_best``, its links whose pair is the best of its B id, and ``count_sum``, the counts of its links' pairs added up."""
    same = tokenizer_pair(a_path, b_path).same
    plain = aligned.sparkSession.createDataFrame([(a, b) for a, b in enumerate(same.tolist()) if b >= 0], "a long, b long")
    # At most one row for each id of A.
    counted = pairs.join(F.broadcast(plain), ["a", "b"], "left_semi").toPandas()
    links, best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    links[counted["a"]], best[counted["a"]] = counted["links"], counted["best"]

    def look_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, times = part.column("same").flatten().to_numpy(), part.column("same_links").flatten().to_numpy()
            ends = part.column("same").value_lengths().to_numpy().cumsum()
            added = [np.diff(np.append(0, np.cumsum(times * value[ids]))[np.append(0, ends)]) for value in (best, links)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], *map(pa.array, added)], names=[*part.schema.names[:-2], "n_best", "count_sum"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    looked_up = aligned.select(*kept, "same", "same_links")
    looked_up = looked_up.mapInArrow(look_up, looked_up.select(*kept).schema.add("n_best", "long").add("count_sum", "long"))
    # A join picks its form by the size of the stored pairs: a few hundred thousand rows are sent to all tasks, more are shuffled.
    coded = pairs.select((F.shiftleft("a", 32) + F.col("b")).alias("others"), F.col("links").alias("pair_links"), F.col("best").cast("long").alias("best"))
    others = aligned.select("row", F.explode(F.arrays_zip("others", "other_links")).alias("o")).select("row", "o.*")
    others = others.join(coded, "others").groupBy("row").agg(
        F.sum(F.col("other_links") * F.col("best")).alias("_best"), F.sum(F.col("other_links") * F.col("pair_links")).alias("_sum"))
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return looked_up.join(others, "row", "left").select("doc_id", *kept[2:6], total("n_best", "_best"), total("count_sum", "_sum"), "groups_sha256")
