"""Mix sources to target weights, exactly and without a global shuffle.

Each source is cut into blocks of documents, dealt by hash. Its target says how many
words the mix takes: whole passes over all blocks, then blocks in order until the rest
is reached, with the last document cut. A splitting tree hands the block draws to the
output shards: each node divides its counts per source between its halves by a
multivariate hypergeometric draw, seeded by the node, so any task can walk from the
root to its own shard. A shard then reads its disjoint blocks and shuffles
only those.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.columns import held_back
from strata.llm.components import _saved

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between spaces and the controls 0x09-0x0D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source.

    The weights repeat over the sources and divide ``share`` times all words. A target stops at
    ``most`` times its source; the excess goes to the others by weight until none is above.
    """
    weight = np.resize(np.asarray(weights, float), len(sizes))
    limit, target, open_ = np.asarray(sizes, float) * most, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = share * sum(sizes)
    while open_.any():
        target[open_] = left * weight[open_] / weight[open_].sum()
        over = open_ & (target > limit)
        if not over.any():
            break
        target[over] = limit[over]
        left -= limit[over].sum()
        open_ &= ~over
    return target.tolist()


def shard_quota(draws: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For one shard: the first draw and the number of draws of each source."""
    counts, first, low, high = np.asarray(draws, np.int64), np.zeros(len(draws), np.int64), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        part = int(counts.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, part, method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, counts


def plan_mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                 block_words: int = 100_000, shard_words: int = 5_000_000, seed: int = 0) -> DataFrame:
    """Decide for every document what the mix takes of it.

    ``docs`` has ``doc_id``, ``source`` and ``text``; its other columns stay, but for those named as an added one. Sources are ordered by code
    point, NULL last, and their number is assumed to fit the driver. Adds ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words, repeats counted) and ``draws``, an array of ``shard`` and
    ``words`` with an entry per time the document is taken. Empty texts have size 0. Rows that are equal in
    doc_id and text are treated alike, so a cut may fall in each of them. Reruns give equal results.
    """
    spark = docs.sparkSession
    added = ["size", "source_size", "target", "taken", "draws"]
    docs, own = held_back(docs, ["doc_id", "source", "text"])
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_pick", F.xxhash64(F.lit(seed), "doc_id", "text"))
    totals = sorted(((s, n) for s, n in sized.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([n for _, n in totals], weights, share, most)
    rows = []
    for number, ((source, size), target) in enumerate(zip(totals, targets)):
        words = round(target)
        rows.append((number, source, size, target, max(1, -(-size // block_words)), words // max(size, 1), words % max(size, 1)))
    sources = spark.createDataFrame(rows, "source_no int, _source string, source_size long, target double, n_blocks long, passes long, rest long")
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", F.expr("pmod(_pick, n_blocks)"))

    earlier = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _saved(
        placed.groupBy("source_no", "block", "passes", "rest", "n_blocks").agg(F.sum("size").alias("words"))
        .withColumn("left", F.col("rest") - F.coalesce(F.sum("words").over(earlier), F.lit(0))),
        "mixture-blocks",
    )
    # The one block per source that the rest ends in, and the document it ends at.
    last = blocks.where("left > 0 and left < words").select("source_no", "block", "left")
    inside = Window.partitionBy("source_no", "block").orderBy("_pick").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        placed.select("source_no", "block", "_pick", "size").join(last, ["source_no", "block"])
        .withColumn("left", F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .where("left > 0 and left <= size").select("source_no", "block", F.col("_pick").alias("cut_at"), F.col("left").alias("cut_words"))
        .dropDuplicates(["source_no", "block"])
    )

    # Draw d of a source is block d % n_blocks in pass d // n_blocks; the numbers of blocks may have gaps.
    per_source = {r["source_no"]: r["n"] for r in blocks.where("left > 0").groupBy("source_no").agg((F.max("block") + 1).alias("n")).collect()}
    draws = [passes * n_blocks + per_source.get(no, 0) for no, _, _, _, n_blocks, passes, _ in rows]
    shards = max(1, round(sum(targets) / shard_words))

    def quotas(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                first, n = shard_quota(draws, shards, int(shard), seed)
                yield pd.DataFrame({"source_no": range(len(n)), "first": first, "n": n, "shard": shard})

    shard_of = (
        spark.range(shards).mapInPandas(quotas, "source_no int, first long, n long, shard long").where("n > 0")
        .select("source_no", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
        .join(sources.select("source_no", "n_blocks"), "source_no")
        .groupBy("source_no", F.expr("draw % n_blocks").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.expr("draw div n_blocks").alias("pass"), "shard"))).alias("passes_in"))
    )
    taken_from = _saved(
        blocks.select("source_no", "block", "passes", (F.col("left") > 0).alias("drawn_again"))
        .join(shard_of, ["source_no", "block"], "left").join(cuts, ["source_no", "block"], "left").drop("passes"),
        "mixture-draws",
    )
    words = F.expr("""case when passes_in is null then array() else filter(transform(passes_in, p -> struct(p.shard as shard,
        case when p.pass < passes or cut_at is null or _pick < cut_at then size when _pick = cut_at then cut_words else 0 end as words)),
        d -> d.words > 0) end""")
    return (
        placed.join(taken_from, ["source_no", "block"], "left").withColumn("draws", words)
        .withColumn("taken", F.expr("aggregate(draws, 0L, (n, d) -> n + d.words)"))
        .select(*[column for name, column in own.items() if name not in added], *added)
    )


def mixed_documents(planned: DataFrame, columns: Sequence[str], seed: int = 0) -> DataFrame:
    """The mix itself: ``columns`` of each taken document, once per draw, and its ``shard``.

    A cut document keeps its first words. Rows of a shard stand together in random order.
    """
    pieces = F.expr(r"array_join(slice(regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0), 1, cast(_draw.words as int)), '')")
    taken = planned.withColumn("_draw", F.explode("draws")).withColumn("text", F.when(F.expr("_draw.words < size"), pieces).otherwise(F.col("text")))
    order = F.xxhash64(F.lit(seed), "_draw", "doc_id")
    return taken.select(*[name for name in columns if name != "shard"], F.col("_draw.shard").alias("shard"), order.alias("_order")).repartition("shard").sortWithinPartitions("shard", "_order").drop("_order")
