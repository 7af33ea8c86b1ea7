"""Each stage of the corpus pipeline on odd rows and on an empty table."""

import corpus_pipeline as P
import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ["_found", "blob", "secrets", "size", "copies", "target", "_copy"]


def prose(letters: str, seed: int, n: int = 80) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two invented languages, with copies, a password, null, empty and foreign texts."""
    rows = [(i, prose("abcde" if i % 2 else "vwxyz", i), "xa" if i % 2 else "xv", f"s{i % 3}") for i in range(40)]
    twin = rows[5][1]
    rows += [(50, twin, "xa", None), (51, twin + " end", None, "s1"), (52, None, None, None), (53, "", "xa", "s1"), (54, "12 34", None, "s1"),
             (55, prose("жзий", 1), None, "s2"), (56, prose("abcde", 99) + " password=abcdefgh12345", None, "s2")]
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    return table.withColumns({c: F.lit("caller") for c in EXTRA}).checkpoint()


def kept(found) -> list[int]:
    return sorted(r["doc_id"] for r in found.collect())


def test_stages_keep_what_they_should(spark, docs):
    known = P.keep_known_languages(spark, docs, "")
    assert kept(known) == [*range(40), 50, 51, 56]
    single = P.drop_near_duplicates(spark, docs, "")
    assert not {50, 51} & set(kept(single)) and {*range(40), 52, 55, 56} <= set(kept(single))
    clean = {r["doc_id"]: r for r in P.redact_secrets(spark, docs, "").collect()}
    before = {r["doc_id"]: r for r in docs.collect()}
    assert clean[56]["text"].endswith(" [secret]") and clean[56]["n_chars"] == len(clean[56]["text"])
    assert all(clean[i]["text"] == before[i]["text"] for i in before if i != 56) and len(clean) == len(before)
    mixed = P.mix_sources(spark, docs, "")
    assert not {52, 53} & set(kept(mixed)) and max(np.bincount(kept(mixed))) <= 3
    for found in (known, single, mixed):
        assert found.columns == docs.columns and {r[c] for r in found.collect() for c in EXTRA} == {"caller"}


def test_stages_leave_an_empty_table_empty(spark, docs):
    for _, stage in P.STAGES:
        assert stage(spark, docs.where("false"), "").collect() == []
