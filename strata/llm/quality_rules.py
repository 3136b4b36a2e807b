"""A ledger of quality rules: measure once, decide later.

Every document is measured once. The ledger keeps the measurements and one
failure bit per rule, so policies (named, versioned sets of rules) and ablations
are integer operations on the ledger and never touch the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm import textmath
from strata.session import scratch_path

#: Rule name -> condition, over the measurements, under which a document fails. The
#: position of a rule is its bit; append new rules and never reorder them.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_upper > 50 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: Policy name and version -> its rules.
POLICIES: dict[str, Sequence[str]] = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper")
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of one whole text; all 0 for NULL.

    Lines are what \\n separates and count if they hold a word. Letters and upper
    case are those of A-Z and a-z.
    """
    data = textmath.byte_array(text)
    starts, ends = textmath.word_spans(data)
    if not len(starts):
        return (0, 0, int(_SYMBOL[data].sum()), 0, 0, 0, 0, 0)
    in_words = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    words = textmath.hashes_of(data, starts, ends)
    _, which, times = np.unique(textmath.window_hashes(words, 3), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words) + 3, bool)
    for shift in range(3):
        covered[again + shift] = True
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = textmath.hashes_of(data, line_starts[filled], line_ends[filled])
    upper, lower = int(((data >= 65) & (data <= 90)).sum()), int(((data >= 97) & (data <= 122)).sum())
    return (
        len(words), int((in_words[ends] - in_words[starts]).sum()), int(_SYMBOL[data].sum()),
        len(lines) - len(np.unique(lines)), int(covered.sum()), len(lines), upper + lower, upper,
    )


def _measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        found = np.array([measure(t) for t in part.column("text").to_pylist()], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.T.copy())], names=["doc_id", *MEASURES])


def rule_ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``doc_id``, the measurements and ``failures`` (bit i: rule i failed), stored in the shared folder.

    One row per input row, whatever its id; only ``doc_id`` (integer) and ``text`` are read.
    """
    path = scratch_path(docs.sparkSession, "rule-ledger")
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measured, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, rule in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    measured.withColumn("failures", failures).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mask(names: Sequence[str], rules: dict[str, str] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << list(rules).index(name) for name in names)


def passes(policy: str, rules: dict[str, str] = RULES):
    """Column over a ledger: no rule of the policy failed."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy], rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str, rules: dict[str, str] = RULES) -> DataFrame:
    """What each rule of a policy rejects: ``rule``, ``n_failed``, ``n_only`` (kept again without it).

    The ledger is first counted by its failure bits, so at most 2**rules rows go on.
    """
    chosen = F.lit(mask(POLICIES[policy], rules)).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(chosen).alias("bits")).agg(F.count("*").alias("n"))
    one_each = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name], rules)).cast("long").alias("bit")) for name in POLICIES[policy]])
    return (
        patterns.select("bits", "n", F.inline(one_each))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.expr("bits & bit") != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
