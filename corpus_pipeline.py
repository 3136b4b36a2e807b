"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder), works on all the documents that its
predecessor kept, and returns documents with the same columns; the last
returns what its token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import near_duplicates, phrase_index, source_mixture, token_frames, word_languages
from strata.llm.columns import held_back
from strata.llm.queries import tokenizer_file
from strata.session import scratch_path, stored

#: Words that a benchmark item needs to tell a leaked passage from common speech.
LEAST_WORDS = 8


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are mostly in one of the languages of the labelled documents. NULL and wordless texts go."""
    held, own = held_back(docs, ["text"])
    judged = word_languages.predict(held, word_languages.train(docs))
    return judged.where((F.col("lang_pred") != word_languages.UNKNOWN) & (F.col("score") >= 0.5)).select(*own.values())


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least doc_id, and one of each repeated row.

    Texts that share a doc_id are judged one by one.
    """
    # Stored, as every repeated row would be compared again otherwise.
    rows = stored(docs.withColumn("_row", F.xxhash64("doc_id", "text")).dropDuplicates(["_row"]), "distinct-documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also if a few of its words were replaced or moved.

    Items of fewer than ``LEAST_WORDS`` words are left out, as ordinary texts say the same by chance."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(phrase_index.terms_of(F.col("text"))) >= LEAST_WORDS)
    found = phrase_index.contamination(docs, benchmark)
    return docs.join(found.where("near").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for; some documents come twice."""
    held, own = held_back(docs, ["doc_id", "source", "text"])
    return source_mixture.mixed_documents(source_mixture.plan_mixture(held), held.columns).select(*own.values())


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files and list them."""
    return token_frames.read_token_files(token_frames.write_token_files(docs, tokenizer_file()))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("mixture", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
