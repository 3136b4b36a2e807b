"""Passages that several documents share, by a sparse suffix array.

Only the suffixes that start at minimisers are retained: of each run of
``WINDOW`` consecutive 8-word sequences, the one with the least hash. Equal
passages select equal positions, so every shared passage of ``min_words`` holds a
suffix whose first words (``min_words`` - ``WINDOW`` + 1 of them) are shared too.
The suffixes are sorted by those words and each is compared with its neighbours.
Those that agree with another document's are extended to the left and right, one word
at a time, as windows of ``min_words``; what equals a window of another document is a
match, and adjoining matches form a passage.

Sorting and extension compare 64-bit word-sequence hashes. The sorted suffixes are cut
into ranges by words and document, so a passage that a third of all documents share
spreads over many tasks, and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm import textmath
from strata.llm.components import _saved

SEED_WORDS, WINDOW = 8, 36


def suffix_starts(words: np.ndarray) -> np.ndarray:
    """Positions of the retained suffixes of one text."""
    seeds = textmath.window_hashes(words, SEED_WORDS)
    if len(seeds) < WINDOW:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


_ROWS = pa.schema({"key": pa.int64(), "doc_id": pa.int64(), "at": pa.int32(), "first": pa.bool_()})
_SCHEMA = "key long, doc_id long, at int, first boolean"


def _first_seen(keys: np.ndarray) -> np.ndarray:
    """Marks the first place of each value."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _batches(found: Iterable[tuple[int, np.ndarray, np.ndarray]], size: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc_id, at, whether the text has the key for the first time) of several texts at a time."""
    docs, keys, places, rows = [], [], [], 0
    for doc, key, at in chain(found, [(0, None, None)]):
        if rows and (rows > size or key is None):
            columns = [np.concatenate(keys).view(np.int64), np.repeat(docs, [len(k) for k in keys]), np.concatenate(places).astype(np.int32),
                       np.concatenate([_first_seen(k) for k in keys])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_ROWS)
            docs, keys, places, rows = [], [], [], 0
        if key is not None and len(key):
            docs.append(doc)
            keys.append(key)
            places.append(at)
            rows += len(key)


def _suffixes(min_words: int):
    """Retained suffixes by their first words, and each whole text with minus its length as its place."""
    prefix = min_words - WINDOW + 1

    def found(parts: Iterator[pa.RecordBatch]):
        for part in parts:
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                words = textmath.word_hashes(text, fold_case=False)
                if len(words) >= min_words:
                    starts = suffix_starts(words)
                    starts = np.append(starts[starts + prefix <= len(words)], 0)
                    ends = starts + prefix
                    ends[-1] = len(words)
                    keys = textmath.span_hashes(words, starts, ends)
                    starts[-1] = -len(words)
                    yield doc, keys, starts

    return lambda parts: _batches(found(parts))


def _extensions(min_words: int):
    """All windows of ``min_words`` that hold a matched suffix."""

    def found(parts: Iterator[pa.RecordBatch]):
        for part in parts:
            for doc, text, matched in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                words, matched = textmath.word_hashes(text, fold_case=False), np.array(matched)
                matched = matched[matched < len(words)]
                reach = np.zeros(len(words) + 2, np.int64)
                np.add.at(reach, np.maximum(matched - WINDOW + 1, 0), 1)
                np.add.at(reach, matched + 1, -1)
                starts = np.flatnonzero(np.cumsum(reach)[: max(0, len(words) - min_words + 1)])
                yield doc, textmath.span_hashes(words, starts, starts + min_words), starts

    return lambda parts: _batches(found(parts))


def compare_neighbours(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one range of suffixes in the order of (``key``, ``doc_id``), those whose words another document has too.

    Suffixes at either end of the range that agree with nothing inside it may agree with the next range's; they come with
    ``sure`` false. Only suffixes of one text with equal words are held back between batches.
    """
    held, opening, known = None, True, None

    def chosen(rows: pa.RecordBatch, mask: np.ndarray, sure: bool) -> pa.RecordBatch:
        rows = rows.filter(pa.array(mask))
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), sure))], names=["key", "doc_id", "at", "sure"])

    for part in parts:
        if not len(part):
            continue
        rows = part if held is None else pa.concat_batches([held, part])
        keys, docs = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(keys))
        agree = docs[starts] != docs[ends - 1]
        agree[0] |= known == keys[0]
        yield chosen(rows, np.repeat(agree, ends - starts), True)
        if opening and not agree[0] and len(starts) > 1:
            yield chosen(rows, np.arange(len(keys)) < ends[0], False)
        opening = opening and len(starts) == 1 and not agree[0]
        held, known = (None, keys[-1]) if agree[-1] else (rows.slice(starts[-1]), None)
    if held is not None:
        yield chosen(held, np.ones(len(held), bool), False)


def _matched_suffixes(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes and keep those that agree with a neighbour of another document."""
    ordered = suffixes.select("key", "doc_id", "at").repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    compared = _saved(ordered.mapInArrow(compare_neighbours, "key long, doc_id long, at int, sure boolean"), "compared-suffixes")
    # At most two keys for each range, so they are sent to all tasks and a frequent key stays spread.
    at_borders = compared.where("not sure")
    met = compared.join(F.broadcast(at_borders.select("key").distinct()), "key", "left_semi").groupBy("key").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high")
    return compared.where("sure").unionByName(at_borders.join(F.broadcast(met.select("key")), "key", "left_semi"))


def _shared(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows whose key stands in two documents or more, with the first and last of those and a ``class_id`` for all of them.

    A document counts once however often it has the key, also if its id stands in several rows and so in ``repeated``."""
    once = rows.where("first").select("key", "doc_id")
    again = once.join(repeated, "doc_id", "left_semi").select("key", "doc_id").distinct()
    once = once.join(repeated, "doc_id", "left_anti").select("key", "doc_id").unionByName(again)
    # Bits are dropped so that the sum can't overflow; the other parts make up for them.
    members = F.xxhash64(F.min("doc_id"), F.max("doc_id"), F.count("*"), F.sum(F.shiftright(F.xxhash64("doc_id"), 24)))
    keys = once.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), members.alias("class_id")).where("low <> high")
    # A join can split the rows of a frequent key over tasks only if no aggregation shares its stage.
    return rows.drop("first").join(_saved(keys, "shared-keys"), "key")


def _runs(hits: DataFrame, min_words: int) -> DataFrame:
    """Join adjoining windows of a document, first those of one class and then all."""
    other = F.expr("if(doc_id = low, high, low)")
    # Equal ranks, as a row may come twice.
    parts = hits.withColumn("part", F.expr("at - dense_rank() over (partition by doc_id, class_id order by at)")).groupBy("doc_id", "class_id", "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("low").alias("low"), F.min(other).alias("other"))
    by_place = Window.partitionBy("doc_id").orderBy("first", "last", "class_id")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    runs = parts.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(by_place))
    words = lambda first, last: (last - first + min_words).cast("int")
    part = F.struct(F.col("first").alias("start_word"), words(F.col("first"), F.col("last")).alias("n_words"), "class_id", F.col("low").alias("first_doc_id"))
    return runs.groupBy("doc_id", "run").agg(
        F.min("first").alias("start_word"), words(F.min("first"), F.max("last")).alias("n_words"), F.min("other").alias("other_doc_id"),
        F.sort_array(F.collect_list(part)).alias("parts")).drop("run")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find every passage of ``min_words`` words or more that another document holds too.

    ``docs`` has integer ``doc_id`` and ``text``. Returns one row per document and
    longest run of shared words: ``doc_id``, ``start_word`` (from 0), ``n_words``,
    ``other_doc_id`` (another document that shares a part of it) and ``parts``: each
    stretch that the same documents hold, with ``start_word``, ``n_words``, ``class_id``
    (the same in all documents that hold it, and in no others) and ``first_doc_id``
    (the least of them).

    Documents with equal texts have a row for the whole text, whose class is all of them.
    What they share with other texts is listed for the first of them only, which stands
    for its copies in ``parts``. Case counts, white space doesn't. Texts with fewer words, NULL texts and rows with a
    NULL doc_id have no passages. ``min_words`` is at least 43.
    """
    if min_words < WINDOW + SEED_WORDS - 1:
        raise ValueError(f"min_words must be at least {WINDOW + SEED_WORDS - 1}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    suffixes = _saved(docs.mapInArrow(_suffixes(min_words), _SCHEMA), "suffixes")
    texts = suffixes.where("at < 0")
    repeated = _saved(texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    # Of equal texts only the first goes on and stands for all.
    whole = _saved(_shared(texts, repeated).select(
        "doc_id", F.lit(0).alias("start_word"), (-F.col("at")).alias("n_words"), F.expr("if(doc_id = low, high, low)").alias("other_doc_id"),
        F.expr("array(struct(0 as start_word, -at as n_words, class_id, low as first_doc_id))").alias("parts"),
        (F.col("doc_id") > F.col("low")).alias("later")), "equal-texts")
    # Bounded by one document: its own suffix positions.
    matched = _matched_suffixes(suffixes.where("at >= 0")).groupBy("doc_id").agg(F.collect_set("at").alias("found"))
    matched = matched.join(whole.where("later").select("doc_id").distinct(), "doc_id", "left_anti")
    # Merged at any size, so that the plan that is tested is the one that large corpora get.
    windows = _saved(docs.join(matched.hint("merge"), "doc_id").mapInArrow(_extensions(min_words), _SCHEMA), "windows")
    return _runs(_shared(windows, repeated), min_words).union(whole.drop("later"))
