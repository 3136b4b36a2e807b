"""Benchmark passages inside training texts, by a positional inverted index.

The terms of the benchmark are counted over the whole corpus. Each window of a
benchmark item is looked up by its rarest terms, in posting lists that hold the terms
around each position. A window occurs where the list of its rarest term, shifted by that
term's offset, agrees with every other term; a proximity match asks for enough of the
terms in any order, so it also finds passages in which words were replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.components import _saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms_of(text: Column) -> Column:
    """Lower-case (A-Z) runs of a-z, 0-9 and characters outside ASCII; empty for NULL."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Every run of ``size`` terms of each item, or the whole item if it is shorter: ``item_id``, ``terms``."""
    items = benchmark.select("item_id", terms_of(F.col("text")).alias("all")).where("size(all) > 0")
    return items.select("item_id", F.explode(F.expr(f"transform(sequence(1, greatest(1, size(all) - {size - 1})), i -> slice(all, i, {size}))")).alias("terms"))


def _saved_small(df: DataFrame, label: str) -> DataFrame:
    """Store a table about the benchmark in few files: many tiny ones look too large to broadcast, and then the corpus is shuffled."""
    return _saved(df.repartition(4), label)


def build_index(docs: DataFrame, windows: DataFrame, size: int = 10, min_terms: int = 8) -> tuple[DataFrame, DataFrame]:
    """The posting lists that a search for ``windows`` reads, and the windows by the terms to look them up.

    A match has ``min_terms`` different terms of a window (or all, if it has fewer), so it misses few enough
    that one of the window's rarest terms is there, with another one near it. Returns the postings (``term``,
    ``doc_id``, ``position`` from 0, ``around`` with up to ``size`` - 1 terms on either side) and a row per window
    and such ``term``, with its ``offset`` and whether it ``leads`` (is the rarest of a window that can occur as
    it is). Terms that the corpus lacks count as the rarest; windows with too many of them are left out.
    """
    words = docs.select("doc_id", terms_of(F.col("text")).alias("words"))
    places = _saved(windows.distinct(), "windows")
    vocabulary = _saved_small(places.select(F.explode("terms").alias("term")).distinct(), "vocabulary")
    counts = words.select(F.explode("words").alias("term")).join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n"))
    placed = places.select("item_id", "terms", F.explode(F.array_distinct("terms")).alias("term")).join(_saved(counts, "term-counts"), "term", "left")
    ranked = placed.groupBy("item_id", "terms").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("rarest"))
    spare = f"greatest(0, size(rarest) - {min_terms})"  # how many terms a match may miss
    looked_up = _saved_small(
        ranked.where(f"size(filter(rarest, t -> t.n = 0)) <= {spare}")
        .select("item_id", "terms", F.expr(f"""filter(transform(slice(rarest, 1, {spare} + 1), (t, i) -> struct(
            t.n, t.term, i = 0 as leads,
            if(size(rarest) - {spare} = 1, array(t.term), transform(slice(rarest, i + 2, {spare} + 1 - i), u -> u.term)) as partners)), t -> t.n > 0)""").alias("keys")),
        "window-keys",
    )
    anchored = looked_up.select("item_id", "terms", F.explode("keys").alias("key")).select(
        "item_id", "terms", "key.term", "key.leads", "key.partners", F.expr("cast(array_position(terms, key.term) - 1 as int)").alias("offset"))
    reach = size - 1
    around = F.expr(f"slice(words, greatest(1, position + {1 - reach}), position + {1 + reach} - greatest(0, position - {reach}))")
    wanted = anchored.select("term", F.explode("partners").alias("partner")).groupBy("term").agg(F.collect_set("partner").alias("partners"))
    postings = (
        words.select("doc_id", "words", F.posexplode("words").alias("position", "term"))
        .join(_saved_small(wanted, "anchor-terms"), "term")
        .select("term", "doc_id", "position", around.alias("around"), "partners")
        .where(F.arrays_overlap("around", "partners")).drop("partners")
    )
    return postings, anchored.drop("partners")


def _near(postings: DataFrame, anchored: DataFrame, size: int, min_terms: int) -> DataFrame:
    """Proximity matches, with the ``start`` and ``n_terms`` of those that are exact occurrences too.

    Windows with fewer different terms match as they stand only: a few common words stand near each other in any text."""
    first = F.expr(f"least(position, {size - 1}) - offset + 1")  # where the window would start in ``around``
    exact = F.expr("leads and first > 0 and slice(around, greatest(first, 1), size(terms)) = terms")
    return (
        postings.join(anchored, "term").withColumn("n_shared", F.size(F.array_intersect("terms", "around")))
        .withColumn("first", first).where((F.col("n_shared") >= min_terms) | exact)
        .select("doc_id", "item_id", "position", "n_shared", F.when(exact, F.col("position") - F.col("offset")).alias("start"), F.size("terms").alias("n_terms"))
    )


def phrase_matches(postings: DataFrame, anchored: DataFrame, size: int = 10) -> DataFrame:
    """Exact occurrences of windows: ``doc_id``, ``item_id``, ``start`` (term position), ``n_terms``."""
    return _near(postings, anchored, size, size).where("start is not null").select("doc_id", "item_id", "start", "n_terms")


def proximity_matches(postings: DataFrame, anchored: DataFrame, min_terms: int = 8) -> DataFrame:
    """Places where ``min_terms`` different terms of a window stand near one of its rarest, in any order.

    ``min_terms`` is at least that of the index. Returns ``doc_id``, ``item_id``, ``position`` of the rare term
    and ``n_shared``; a place can come once for each rare term.
    """
    return _near(postings, anchored, 1, min_terms).select("doc_id", "item_id", "position", "n_shared")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, min_terms: int = 8) -> DataFrame:
    """Mark the words of each document that stand inside an occurrence of a benchmark window.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (as text, sorted), ``near`` (whether it has a
    proximity match, as every occurrence is) and ``near_item_ids``. NULL and
    wordless texts have no words and no hits. Rows that share a doc_id share their hits; a row with
    a NULL doc_id has none. Items with a NULL item_id count as hits but aren't listed.
    """
    matches = _saved(_near(*build_index(docs, benchmark_windows(benchmark, size), size, min_terms), size, min_terms).drop("position", "n_shared").distinct(), "matches")
    found = matches.where("start is not null")
    # Both windows and sets are bounded by one document and the benchmark.
    so_far = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select("doc_id", "start", (F.col("start") + F.col("n_terms")).alias("end")).distinct()
    covered = spans.withColumn("from", F.greatest("start", F.max("end").over(so_far))).groupBy("doc_id").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit"))
    item = F.col("item_id").cast("string")
    items = matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), item))).alias("item_ids"), F.array_sort(F.collect_set(item)).alias("near_item_ids"), F.lit(True).alias("near"))
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", F.size(terms_of(F.col("text"))).cast("long").alias("n_words"))
        .join(items.join(covered, "doc_id", "left"), "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near", F.lit(False)).alias("near"), F.coalesce("near_item_ids", none).alias("near_item_ids"))
    )
