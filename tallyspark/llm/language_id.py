"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams typical of it.  The filters lie across one
table: cell i holds bit i of every filter, one bit for each language, in words of 64 bits.
So a few look-ups return all languages of a word that contain an n-gram at once.  A document is in the language with the
most n-grams, after the hits that its filter gives by chance are taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import small_batches

#: Characters of an n-gram.
N = 4
#: Labelled documents to learn from in each language; more do not change the typical n-grams.
DOCUMENTS_PER_LANGUAGE = 2000
#: Cells of the filter table, as a power of two, and look-ups for each n-gram.
TABLE_BITS = 20
PROBES = 3
#: An n-gram is typical of a language if its rate there is this share of its highest rate.
TYPICAL_SHARE = 0.25
#: N-grams that occur once count from this rate on.
RARE = 1e-5
#: Characters handled at once by a Python worker, if no single text is longer.
CHUNK = 250_000
#: Code that stands for every character that is not a letter.
_BLANK = 1


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """The lower-case code point of every letter, and ``_BLANK`` for every other character."""
    codes = np.full(sys.maxunicode + 1, _BLANK, np.uint32)
    for point in range(sys.maxunicode + 1):
        character = chr(point)
        if character.isalpha():
            codes[point] = ord(character.lower()[0])
    return codes


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, the text of each, and which texts have a letter."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    joined = " " + "  ".join(texts) + " "
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    text = np.repeat(np.arange(len(texts)), lengths)
    lettered = np.bincount(text[codes != _BLANK], minlength=len(texts)) > 0
    # Runs of blanks count as one; a text keeps the blank before and after it.
    keep = np.r_[True, (codes[1:] != _BLANK) | (codes[:-1] != _BLANK) | (text[1:] != text[:-1])]
    codes, text = codes[keep].astype(np.uint64), text[keep]
    n = max(len(codes) - N + 1, 0)
    grams = np.zeros(n, np.uint64)
    for k in range(N):
        grams = grams * np.uint64(0x100000001B3) + codes[k:n + k]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    whole = text[:n] == text[N - 1:n + N - 1]
    return grams[whole], text[:n][whole], lettered


def _cells(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The table cells of each n-gram, one probe after another."""
    for probe in range(PROBES):
        yield ((grams >> np.uint64(20 * probe)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, at
            start, size = at, 0
        size += len(text) + 2
    if texts:
        yield start, len(texts)


@dataclass
class LanguageFilters:
    """The languages, most frequent first, and the filter table: a row of cells for every 64 of them."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self) -> None:
        #: Share of n-grams outside a language that its filter contains by chance.
        self.chance = np.array([(self.table[k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() ** PROBES
                                for k in range(len(self.languages))])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the share of its n-grams that the language contains."""
        names, scores = [], []
        for start, end in _chunks(texts):
            grams, text, lettered = _grams(texts[start:end])
            first, *rest = _cells(grams)
            total = np.maximum(np.bincount(text, minlength=end - start), 1)
            hits = np.empty((len(self.languages), end - start))
            for word, row in enumerate(self.table):
                masks = row[first]
                for cells in rest:
                    masks &= row[cells]
                for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                    hits[k] = np.bincount(text, masks >> np.uint64(k % 64) & np.uint64(1), end - start) / total
            share = np.clip((hits - self.chance[:, None]) / (1 - self.chance[:, None]), 0, 1)
            best = share.argmax(axis=0)
            names += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, share.max(axis=0), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


#: The language of a text without letters.
UNDETERMINED = "und"


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters of the languages in ``labelled``; rows without text or language are left out.

    Learns from about ``per_language`` different texts of each language, chosen by their hash;
    copies count once.  The driver receives the filter table alone, 8 MB for every 64 languages.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    texts = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).count()
    sizes = texts.groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).orderBy(F.desc("rows"), "lang").collect()
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1 << TABLE_BITS), np.uint64))
    languages = [row["lang"] for row in sizes]
    # pmod of the text's hash is even over 0 to 999,999
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], int(1e6 * min(1, per_language / row["texts"])) + 1)])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")]).dropDuplicates(["lang", "text"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for start, end in _chunks(texts):
                    grams, number = np.unique(_grams(texts[start:end])[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": number})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))  # a row for each language
    number = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])
    rates = counts.join(totals, "lang").groupBy("gram").agg(
        F.collect_list(F.struct((F.col("n") / F.col("total")).alias("rate"), number[F.col("lang")].alias("number"))).alias("rates"),
        F.max(F.col("n") / F.col("total")).alias("most"), F.sum("n").alias("n")).where(
            (F.col("n") > 1) | (F.col("most") >= RARE))  # in a language with few texts, most n-grams occur once
    typical = rates.select("gram", F.explode(F.filter("rates", lambda r: r["rate"] >= F.col("most") * TYPICAL_SHARE)["number"]).alias("number"))
    typical = typical.groupBy("gram", F.floor(F.col("number") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("mask"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cells in _cells(batch["gram"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"cell": cells, "word": batch["word"], "mask": batch["mask"]})

    filled = typical.mapInPandas(spread, "cell long, word int, mask long").groupBy("cell", "word").agg(F.bit_or("mask").alias("mask"))
    with small_batches(labelled.sparkSession):
        filled = filled.toPandas()
    table = np.zeros((-(-len(languages) // 64), 1 << TABLE_BITS), np.uint64)
    table[filled["word"], filled["cell"]] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters(languages, table)


def identify(filters: LanguageFilters, text: str | Column = "text") -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for each text.

    A null text or one without letters is ``und`` with score 0.  A text that no filter knows
    gets the most frequent language with score 0.  Equal shares go to the more frequent one.
    """
    if not filters.languages:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = filters.predict(texts.fillna("").tolist())
        return pd.DataFrame({"language": names, "score": scores})

    return predict(text)
