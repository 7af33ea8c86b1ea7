"""Parsing of the text fields of order lines into typed values.

All parsing is done with built-in expressions so it stays inside whole-stage
code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing, the same list pandas uses for na_values by default.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Accepted date shapes: day-first with one or two digit day and month, or ISO.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Accepted amount shape: optional minus, digits, optional point with up to four digits.
AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{0,4})?\z"

SALES_TYPE = "decimal(18,4)"


def null_if_missing(c: Column | str) -> Column:
    """The text unchanged, or null when it is exactly one of the missing tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_day_first_date(c: Column | str, strict: bool = False) -> Column:
    """Trimmed text as a date: ``d/m/yyyy`` (day first) or ``yyyy-mm-dd``.

    Impossible calendar dates and any other text give null, or, when ``strict``,
    fail the job with an error naming the value (null input stays null).
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    parsed = (
        F.when(t.rlike(DAY_FIRST_SHAPE), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(ISO_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )
    if not strict:
        return parsed
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date: "), c)).cast("date")).otherwise(parsed)


def parse_amount(c: Column | str) -> Column:
    """Trimmed text as ``decimal(18,4)``; null unless it has the plain amount shape."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(AMOUNT_SHAPE), t.try_cast(SALES_TYPE)).otherwise(
        F.lit(None).cast(SALES_TYPE))
