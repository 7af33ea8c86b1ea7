"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the data
folder; all but the last return the columns of ``documents``.  Other columns are kept as well.
Null and empty texts have no language, so the first stage drops them; the later stages take
them as empty.  Each of several equal rows is treated alike, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import jobs, language_id, mixing, near_dedup, packing, secret_scan
from tallyspark.llm.own_columns import set_aside
from tallyspark.llm.scratch import save
from tallyspark.llm.text_columns import word_count
from tallyspark.session import scratch_path

#: Share of a text's n-grams that its language must know.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; those without letters or in no known language go."""
    docs, back = set_aside(docs, "_found")
    filters = language_id.learn_languages(docs)
    found = docs.withColumn("_found", language_id.identify(filters))
    known = found.where((F.col("_found.language") != language_id.UNDETERMINED)
                        & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)).drop("_found")
    return back(save(known, "known-languages"))  # saved here, as that passes whole texts to Python in small batches


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the lowest id."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    docs, back = set_aside(docs, "blob", "secrets")
    found = secret_scan.scan_versions(docs, scratch_path(spark, f"secret-ledger-{uuid.uuid4().hex}"))
    found = found.withColumn("text", secret_scan.redact("text")).withColumn("n_chars", F.length("text").cast("long"))
    return back(found.select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or repeated."""
    docs, back = set_aside(docs, "size", "preference", "source_size", "target", "copies", "_copy")
    sized = docs.withColumn("size", word_count("text"))
    sizes = save(sized.select("doc_id", "source", "size"), "sizes")
    mixed = mixing.apply_mix(sized, mixing.plan_mix(sizes, jobs.rising_weights(sizes))).where("copies > 0")
    return back(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 4096 tokens."""
    pieces = packing.tokenize_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packing.pack(pieces, 4096)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder, each result written before the next stage."""
    docs = jobs.read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
