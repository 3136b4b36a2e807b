"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a row per input row, or per finding."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm import near_duplicates, phrase_index, quality_rules, repeated_passages, reply_trees, source_mixture, token_alignment, token_counts, token_frames, warc_zstd, whitening, word_languages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(parts: Column, separator: str = ",") -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names, by default the word-end BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold, with a checksum of each document's ids."""
    return token_frames.read_token_files(token_frames.write_token_files(_table(spark, folder, "documents"), tokenizer_file()))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and whether the prose policy keeps it."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("prose-1").alias("kept"), "failures")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that stands in several documents."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    return warc_zstd.read_archives(warc_zstd.write_archives(_table(spark, folder, "pages")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training to measure accuracy."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"))
    model = word_languages.train(docs.where("not held_out"))
    return word_languages.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources to target weights takes of each document."""
    return source_mixture.plan_mixture(_table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, of how many items, and which items it nearly holds."""
    found = phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha256(F.col("item_ids")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "near", "near_item_ids")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as turns, and summarise what can be read back from the texts."""
    read = reply_trees.read_conversations(reply_trees.format_conversations(reply_trees.turns_as_replies(turns)))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("loss_texts", "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), _sha256(said, "").alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4)


def counted_documents(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and which of them exceed a context of ``limit`` tokens."""
    counted = token_counts.token_counts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common the pairs of ids are that meet in it."""
    tokenizers = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    texts = token_alignment.aligned_texts(_table(spark, folder, "documents"), *tokenizers)
    return token_alignment.with_pair_counts(texts, token_alignment.pair_counts(texts, *tokenizers), *tokenizers)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 directions of unit variance, with the exactness of the fit."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whitening.whitened(vectors, "vec_id", "embedding")
