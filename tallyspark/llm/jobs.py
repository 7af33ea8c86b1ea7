"""The training-text jobs: each reads a table of a data folder, mostly ``documents.parquet``, and returns a row per document, piece or page."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm import (
    language_id,
    license_scan,
    line_cleaning,
    mixing,
    near_dedup,
    packing,
    secret_scan,
    substring_dedup,
    token_counts,
    web_archive,
)
from tallyspark.llm.scratch import save
from tallyspark.llm.text_columns import word_count
from tallyspark.session import scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rising_weights(sizes: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in order of their names, the unnamed source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    sizes = read_documents(spark, data_dir).select("doc_id", "source", word_count("text").alias("size"))
    sizes = save(sizes, "sizes")
    mixed = mixing.apply_mix(sizes, mixing.plan_mix(sizes, rising_weights(sizes)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document, packed into sequences of 4096 tokens."""
    pieces = packing.tokenize_pieces(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"),
                                     capacity=4096, end_id=1)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(pieces, 4096).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the remaining quarter, on which accuracy can be measured.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    filters = language_id.learn_languages(docs.where(~F.col("held_out")))
    found = docs.withColumn("found", language_id.identify(filters))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document kept of each group.

    Documents are linked if 85% of their three-word shingles are common to both.
    """
    groups = near_dedup.near_duplicates(read_documents(spark, data_dir), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 20 or more words that occur earlier."""
    kept = substring_dedup.remove_repeats(read_documents(spark, data_dir), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has passwords, keys and other secrets, scanned with a new ledger."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = secret_scan.scan_versions(docs, scratch_path(spark, f"secret-ledger-{uuid.uuid4().hex}"))
    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(number, kinds), F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept after line-first cleaning."""
    docs = line_cleaning.text_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    docs = line_cleaning.clean_lines(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.col("enough_left")).alias("kept"))


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names, and where its license phrases stand."""
    docs = license_scan.scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))

    def labels(*found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in found]))), ",")

    phrase = F.size("phrases") > 0
    return docs.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"),
        F.when(phrase, 1.0).otherwise(F.coalesce(F.array_max("licenses.priority") / 100, F.lit(0.0))).alias("score"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, length and digest of every page's record, read back from a new archive of ``pages.parquet``."""
    archive = scratch_path(spark, f"web-archive-{uuid.uuid4().hex}")
    web_archive.archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), archive)
    return web_archive.read_archive(spark, archive).select(
        F.col("record_id").cast("long").alias("page_id"), F.col("n_bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
