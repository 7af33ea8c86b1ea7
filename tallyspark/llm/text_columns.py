"""Column expressions on words, which are runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used within."""
    return F.transform(F.array(value), use)[0]


def blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each block has elements."""
    return once(values, lambda v: once(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda n: F.when(F.size(v) > 0, F.transform(
        F.sequence(F.lit(1), F.size(v), n), lambda at: F.slice(v, at, n))).otherwise(F.slice(F.array(v), 1, 0))))


def running_totals(values: Column) -> Column:
    """The sum of an array of integers up to each element.

    An array is copied for each element added to it, so sums are made within short blocks first.
    """
    def sums(items: Column) -> Column:
        return F.aggregate(items, F.array().cast("array<int>"), lambda done, n: F.array_append(
            done, n + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))

    def joined(parts: Column) -> Column:
        ends = sums(F.transform(parts, lambda part: F.element_at(part, -1)))
        return F.flatten(F.zip_with(parts, ends, lambda part, end: F.transform(part, lambda n: n + end - F.element_at(part, -1))))

    return once(F.transform(blocks(values), sums), joined)


def match_spans(text: Column, pattern: str | Column, group: Column | None = None, measure: Callable[[Column], Column] = F.length) -> Column:
    """All matches of a pattern in a text: array of start, end (from 0, end exclusive), match, value.

    Matches are leftmost and do not overlap.  ``value`` is the given group, else the match.
    Places are what the text before them measures, in code points unless ``measure`` says
    otherwise.  The text between matches gives them.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = found if group is None else F.regexp_extract_all(text, pattern, group)
    gaps = F.split(text, pattern, -1)
    ends = running_totals(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: measure(gap) + measure(match)))
    return F.zip_with(F.arrays_zip(ends.alias("end"), found.alias("match")), values, lambda at, value: F.struct(
        (at["end"] - measure(at["match"])).alias("start"), at["end"].alias("end"),
        at["match"].alias("match"), value.alias("value")))
