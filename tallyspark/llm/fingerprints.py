"""Document fingerprints that are sums of paragraph vectors.

Each paragraph is hashed to a wide vector, and a document's fingerprint is their sum, each
number modulo a power of two.  So the order of paragraphs does not matter, and a paragraph
is added to or taken from a fingerprint without the rest of the document.  The first
numbers come from the whole paragraph and decide equality; the others count its word pairs
by a few bits of their hash, which tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.own_columns import set_aside

#: Numbers hashed from whole paragraphs, and numbers that count word pairs; all are modulo 2**32.
EQUALITY_LANES = 8
LIKENESS_LANES = 64
_MODULUS = 1 << 32


def _pair_marks(paragraph: Column) -> Column:
    """A character for each pair of neighbouring words, the last word standing alone."""
    words = F.filter(F.split(paragraph, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.char(
        F.xxhash64(a, b).bitwiseAND(F.lit(LIKENESS_LANES - 1)) + ord("0")))


def with_fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of a text column, an array of numbers.

    Paragraphs are lines.  A null text is empty, which has one empty paragraph.
    Repeated rows have equal fingerprints, and other columns are kept.
    """
    df, back = set_aside(df, "_paragraphs", "_marks")
    columns = df.columns
    df = df.withColumn("_paragraphs", F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    df = df.withColumn("_marks", F.array_join(F.flatten(F.transform("_paragraphs", _pair_marks)), ""))
    # The lane is hashed first, so paragraphs that collide in one lane differ in the others.
    sums = F.transform(F.sequence(F.lit(0), F.lit(EQUALITY_LANES - 1)), lambda lane: F.aggregate(
        "_paragraphs", F.lit(0).cast("long"), lambda total, p: F.pmod(total + F.pmod(F.xxhash64(lane, p), F.lit(_MODULUS)), F.lit(_MODULUS))))
    counts = [(F.octet_length("_marks") - F.octet_length(F.replace("_marks", F.lit(chr(ord("0") + k)), F.lit("")))).cast("long")
              for k in range(LIKENESS_LANES)]
    return back(df.select(*[c for c in columns if c != into], F.concat(sums, F.array(*counts)).alias(into)))


def add(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(_MODULUS)))


def subtract(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of the paragraphs of ``a`` without those of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(_MODULUS)))


def as_text(fingerprint: str | Column) -> Column:
    """The fingerprint as hexadecimal digits, eight for each number."""
    return F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.lower(F.hex(n)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """How alike two documents are by their fingerprints, from 0 to 1; equal ones are 1.

    This is the correlation of their counts of word pairs.
    """
    def centred(fingerprint: str) -> Column:
        counts = F.slice(fingerprint, EQUALITY_LANES + 1, LIKENESS_LANES)
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda n, x: n + x)
        return F.transform(F.arrays_zip(counts.alias("n"), F.array_repeat(total, LIKENESS_LANES).alias("total")),
                           lambda s: s["n"] - s["total"] / LIKENESS_LANES)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, n: total + n)

    norm = F.sqrt(dot(centred(a), centred(a)) * dot(centred(b), centred(b)))
    cosine = F.when(norm > 0, dot(centred(a), centred(b)) / norm).otherwise(0.0)
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
