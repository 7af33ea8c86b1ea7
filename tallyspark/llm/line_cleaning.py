"""Line-first cleaning: drop bad lines, then documents that lose too much of their text.

Each line is judged alone by rules on punctuation, navigation and boilerplate.  What fails
goes, and a document of which too little is left goes as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.own_columns import set_aside
from tallyspark.llm.text_columns import WORD

#: Largest share of its characters that a document may lose.
MOST_LOST = 0.5
#: Lines with fewer words than this must end like a sentence.
HEADING_WORDS = 8
#: Words in the windows that show repetition within a text.
REPEAT_WINDOW = 8
#: Phrases of notices and controls that web pages repeat, in lower case.
BOILERPLATE = (
    "cookie policy", "use cookies", "accept cookies", "privacy policy", "terms of service", "terms of use",
    "all rights reserved", "enable javascript", "javascript is disabled", "sign in to", "log in to",
    "subscribe to our", "share this", "click here", "read more", "items in cart", "lorem ipsum",
)
_SENTENCE_END = r"""[.!?…:;。！？؟।][\s"'”’»)\]]*$"""
_SEPARATOR = r"[|»›•·>]"
#: Shortest line that can be shouting; over half of so many letters are capitals.
SHOUTED_LENGTH = 20
_CAPITALS = rf"^(?:\P{{Lu}}*+\p{{Lu}}){{{SHOUTED_LENGTH // 2 + 1}}}"


def _boilerplate(line: Column) -> Column:
    return F.rlike(line, F.lit("(?i)" + "|".join(BOILERPLATE)))


def _shouting(line: Column) -> Column:
    """Whether most letters of a line are capitals; letters of scripts without case are not."""
    # Few lines have enough capitals, and only their letters are counted.
    return F.rlike(line, F.lit(_CAPITALS)) & (F.length(line) >= SHOUTED_LENGTH) & (
        F.regexp_count(line, F.lit(r"\p{Lu}")) * 2 > F.regexp_count(line, F.lit(r"\p{L}")))


def line_passes(line: Column) -> Column:
    """Whether a line with a word ends like a sentence or is long, and is not navigation or shouting."""
    # The end of a sentence is among the last characters; rules that decide cheaply come first.
    sentence = F.rlike(F.right(line, F.lit(8)), F.lit(_SENTENCE_END)) | (F.regexp_count(line, F.lit(WORD)) >= HEADING_WORDS)
    navigation = F.rlike(line, F.lit(_SEPARATOR)) & (
        F.regexp_count(line, F.lit(_SEPARATOR)) * 4 > F.regexp_count(line, F.lit(WORD)))
    return sentence & ~navigation & ~_shouting(line)


def _has_word(line: Column) -> Column:
    return F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))


def _shift(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _window_hashes(docs: DataFrame, words: str, window: int) -> DataFrame:
    """``docs`` with ``_hashes``, a hash for each ``window`` neighbouring words.

    Hashes of neighbouring words are joined to those of 2, 4, ... words, and two of these
    that overlap cover a window.
    """
    def join(width: int) -> Column:
        values = F.col("_hashes")
        own = F.slice(values, 1, F.greatest(F.size(values) - width, F.lit(0)))
        return F.zip_with(own, _shift(values, width), lambda a, b: F.xxhash64(a, b))

    docs = docs.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    width = 1
    while 2 * width <= window:
        docs = docs.withColumn("_hashes", join(width))
        width *= 2
    return docs.withColumn("_hashes", join(window - width)) if window > width else docs


def _repeated_words(hashes: Column, window: int) -> Column:
    """How many words lie in windows whose hash occurs more than once."""
    # Sorted by hash, a window is repeated if a neighbour has the same hash.
    ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    pairs = F.filter(F.zip_with(ordered, _shift(ordered, 1), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["at"], b["at"]))), lambda pair: pair.isNotNull())
    places = F.array_sort(F.array_distinct(F.flatten(pairs)))
    # Each window adds the words that the next one does not cover.
    steps = F.zip_with(places, _shift(places, 1), lambda at, following: F.least(
        F.lit(window), F.coalesce(following - at, F.lit(window))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``clean_text``, the lines that pass, and ``enough_left``.

    Lines without words count neither way.  A null text is empty; a text without words has
    nothing left.  No document is dropped here, repeated rows included.  Other columns are kept
    unless they are named like the new ones.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), _has_word)
    docs, back = set_aside(docs, "_lines", "_lower", "_kept")
    columns = [c for c in docs.columns if c not in ("clean_text", "enough_left")]
    docs = docs.withColumn("_lines", lines).withColumn("_lower", F.lower(content))
    # Few documents have a boilerplate phrase; only their lines are searched for it.
    phrase = reduce(Column.__or__, [F.contains("_lower", F.lit(p)) for p in BOILERPLATE])
    docs = docs.withColumn("_kept", F.when(phrase, F.filter("_lines", lambda line: line_passes(line) & ~_boilerplate(line))).otherwise(
        F.filter("_lines", line_passes)))

    def size(lines: str) -> Column:
        return F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(line))

    return back(docs.select(*columns, F.array_join("_kept", "\n").alias("clean_text"),
                       ((F.size("_kept") > 0) & (size("_kept") >= (1 - MOST_LOST) * size("_lines"))).alias("enough_left")))


def text_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of a text's words, symbols, repeated lines and repeated words.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; all 0 for a null text.
    Other columns are kept unless they are named like these.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    docs, back = set_aside(docs, "_words", "_lines", "_hashes")
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    columns = [c for c in docs.columns if c not in added]
    docs = docs.withColumn("_words", F.regexp_extract_all(content, F.lit(WORD), F.lit(0)))
    docs = docs.withColumn("_lines", F.filter(F.split(content, "\n"), _has_word))
    docs = _window_hashes(docs, "_words", REPEAT_WINDOW)
    repeated = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), _repeated_words(F.col("_hashes"), REPEAT_WINDOW))
    return back(docs.select(
        *columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words")))
