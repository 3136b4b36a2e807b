"""Near-duplicate documents: MinHash bands, then sequential Bayesian checks.

1. Each text becomes its set of word shingles; texts with equal sets are one.
2. A MinHash signature is cut into bands. Texts that share a band value are
   linked into candidate clusters, by one edge each to the band's smallest id.
3. Inside a cluster, signatures are compared a batch of hashes at a time. A pair
   is dropped once the posterior chance that it reaches the threshold is below
   ``miss``. Pairs that stay are decided on their full shingle sets.

Pairs already connected are skipped, so a cluster yields a spanning set of
links and never all its pairs. A cluster above ``block`` texts is first compared in
blocks, each with the same few pivot texts, which connect the copies of one text over
all blocks. Only what is still apart then meets across blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from strata.llm import textmath
from strata.llm.components import _saved, connected_components, forest

BANDS, ROWS = 40, 6
PIVOTS = 8
_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; NULL and texts without words have none.
    """
    words = textmath.word_hashes(text)
    return np.unique(textmath.window_hashes(words, max(1, min(size, len(words)))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (low[i : i + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    starts = np.arange(BANDS) * ROWS
    keys = textmath.span_hashes(sig.astype(np.uint64), starts, starts + ROWS)
    return textmath.mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_matches(threshold: float, miss: float, batch: int, total: int) -> dict[int, int]:
    """For each number of hashes compared, the matches below which a pair is dropped.

    With a uniform prior, similarity after m matches in n is Beta(m+1, n-m+1), and
    its chance to reach t equals that of at most m successes in n+1 trials at t.
    """
    needed = {}
    for n in [*range(batch, total, batch), total]:
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def _sketches(shingle: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, digests, bands = [], [], []
            for text in part.column("text").to_pylist():
                found = shingle_set(text, shingle)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_keys(signature(found)) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"])

    return run


_BAND_ROWS = "band long, a long, b long"


def _least_of_each(band: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by band, the first place of each band, and for every row the least doc_id of its band."""
    order = np.lexsort((doc, band))
    starts = np.flatnonzero(np.diff(band[order], prepend=band[order[:1]] - 1))
    return order, starts, np.repeat(doc[order[starts]], np.diff(starts, append=len(order)))


def _band_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per band value of a batch, with its least doc_id, and links of the others to that one (with ``b``).

    So a value that very many texts share is dealt out once per batch and not once per text."""
    for part in parts:
        band = part.column("bands").flatten().to_numpy()
        doc = np.repeat(part.column("doc_id").to_numpy(), part.column("bands").value_lengths().to_numpy())
        order, starts, least = _least_of_each(band, doc)
        a, b = forest(doc[order], least)
        bands = np.concatenate([band[order[starts]], a])
        yield pa.RecordBatch.from_arrays(
            [pa.array(bands), pa.array(np.concatenate([least[starts], a])), pa.array(np.concatenate([np.full(len(starts), -1), b]), mask=np.arange(len(bands)) < len(starts))],
            names=["band", "a", "b"])


def _band_links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the texts of all batches that share a band value; a task has all rows of its values."""
    rows = pa.Table.from_batches(parts, schema=pa.schema([(name, pa.int64()) for name in ("band", "a", "b")]))
    linked = rows["b"].is_valid()
    known, rows = rows.filter(linked), rows.filter(pa.compute.invert(linked))
    doc = rows["a"].to_numpy()
    order, _, least = _least_of_each(rows["band"].to_numpy(), doc)
    a, b = forest(np.concatenate([doc[order], known["a"].to_numpy()]), np.concatenate([least, known["b"].to_numpy()]))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _links(shingle: int, percent: int, miss: float, batch: int = 24):
    needed = least_matches(percent / 100, miss, batch, BANDS * ROWS)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Links that connect what is similar and not ``known`` to be connected; only across places if there are two."""
        cross = bool((group["x"] != group["y"]).iloc[0])
        group = group.sort_values(["place", "doc_id"])
        ids, place = group["doc_id"].to_numpy(), group["place"].to_numpy()
        sets = [shingle_set(t, shingle) for t in group["text"]]
        sigs, sizes = np.stack([signature(s) for s in sets]), np.array([len(s) for s in sets])
        label, links = np.unique(group["known"].to_numpy(), return_inverse=True)[1], []
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            rest = rest[(label[rest] != label[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
            if cross:
                rest = rest[place[rest] != place[i]]
            same, done = np.zeros(len(rest), np.int64), 0
            for upto, least in needed.items():
                same += (sigs[rest, done:upto] == sigs[i, done:upto]).sum(axis=1)
                rest, same, done = rest[same >= least], same[same >= least], upto
            for j in rest[np.argsort(-same, kind="stable")]:
                if label[i] != label[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        links.append((ids[i], ids[j]))
                        label[label == label[j]] = label[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _compared(docs: DataFrame, dealt: DataFrame, links) -> DataFrame:
    """Links between texts that meet. ``dealt`` has ``node``, ``component``, ``known``, its ``place`` and the ``others`` it meets."""
    return (
        # Merged at any size, so that shuffled bytes follow the input.
        docs.join(dealt.hint("merge"), F.col("doc_id") == F.col("node"))
        .where(F.col("text").rlike("[^ \\t-\\r]"))
        .withColumn("other", F.explode("others"))
        .select("component", F.least("place", "other").alias("x"), F.greatest("place", "other").alias("y"), "place", "known", "doc_id", "text")
        .groupBy("component", "x", "y").applyInPandas(links, "a long, b long")
    )


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal the texts of large clusters again, by the ``groups`` found so far.

    A connected group of more than half a block gets places of its own, which never meet each other; the
    smaller groups of a cluster share places, which meet all. Clusters that are one group are left out.
    """
    labelled = _saved(members.join(groups.select("node", F.col("component").alias("known")), "node", "left").select("component", "node", "load", F.coalesce("known", "node").alias("known")), "labelled")
    sizes = labelled.groupBy("component", "known").agg(F.sum("load").alias("n")).withColumn("part", F.expr("if(2 * n > 1, known, null)"))
    sizes = _saved(sizes, "group-sizes")
    parts = sizes.groupBy("component", "part").agg(F.ceil(F.sum("n")).alias("blocks"))
    places = parts.select("component", "part", F.explode(F.expr("sequence(1L, blocks)")).alias("i"))
    places = places.groupBy("component").agg(
        F.collect_list(F.struct("part", F.xxhash64("part", "i").alias("place"))).alias("places"),
        F.countDistinct("part").alias("large"), F.count_if(F.col("part").isNull()).alias("shared")).where("large > 1 or shared > 0")
    held = sizes.alias("s").join(parts.alias("p"), F.expr("s.component = p.component and s.part <=> p.part")).select("s.component", "known", "s.part", "blocks")
    return labelled.join(_saved(held, "group-blocks"), ["component", "known"]).join(_saved(places.select("component", "places"), "places"), "component").select(
        "node", "component", "known", F.expr("xxhash64(part, 1L + pmod(xxhash64(node), blocks))").alias("place"),
        F.expr("transform(filter(places, p -> part is null or p.part is null or p.part <> part), p -> p.place)").alias("others"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6, block: int = 10_000, block_shingles: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has integer ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether it is that document), one row per
    input row. NULL and wordless texts have no shingles and link with nothing. Rows
    with a NULL doc_id come back unlinked, with a NULL component, and are kept.
    Rows that share a doc_id share its component. Texts are compared in blocks of about ``block`` texts
    and ``block_shingles`` shingles at most, which bounds a task's time and memory; the result doesn't depend on them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _saved(docs.mapInArrow(_sketches(shingle), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    known = sketches.where("doc_id is not null and digest is not null")
    # Stored, so that the join can split a text that a third of all documents equal.
    first = _saved(known.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first-copies")
    copies = _saved(known.select("doc_id", "digest", "bands", "n_shingles").join(first, "digest").select("doc_id", "first_id", "n_shingles", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands")).alias("bands")), "copies")

    # One text stands for all that equal it, and the others take its component. Only ids with several texts link those.
    several = copies.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a <> b").select("doc_id")
    same = copies.join(several, "doc_id", "left_semi").where("doc_id <> first_id").select("doc_id", "first_id")
    leaders = copies.where("bands is not null").select("doc_id", "bands")
    clusters = connected_components(leaders.mapInArrow(_band_rows, _BAND_ROWS).repartition("band").mapInArrow(_band_links, "a long, b long"))
    pivots = F.array(*[F.min_by("node", F.xxhash64(F.lit(i), "node")) for i in range(PIVOTS)])
    # The share of a block that a text fills, by number or by length.
    loads = copies.where("bands is not null").groupBy("doc_id").agg(F.sum(F.greatest(F.lit(1 / block), F.col("n_shingles") / block_shingles)).alias("load"))
    clusters = _saved(clusters.join(loads, F.col("node") == F.col("doc_id")).drop("doc_id"), "clusters")
    sizes = _saved(clusters.groupBy("component").agg(F.ceil(F.sum("load") - 1e-9).alias("blocks"), pivots.alias("pivots"))
                   .select("component", "blocks", F.when(F.col("blocks") > 1, F.col("pivots")).alias("pivots")), "cluster-sizes")
    members = clusters.join(sizes, "component")
    visited = F.expr("if(array_contains(pivots, node), sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))")
    dealt = members.select("node", "component", F.col("node").alias("known"), F.explode(visited).alias("place")).withColumn("others", F.array("place"))
    compare = _links(shingle, percent, miss)
    groups = connected_components(_compared(docs, dealt, compare).union(same))
    large = members.where("blocks > 1").select("node", "component", "load")
    if not large.isEmpty():
        apart = _saved(_still_apart(large, groups), "still-apart")
        if not apart.isEmpty():
            groups = connected_components(groups.union(_compared(docs, apart, compare)))
    groups = first.join(groups, F.col("first_id") == F.col("node"), "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
        .join(_saved(groups, "groups-of-texts"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
