"""Dashboard filters: the offered choices and the evaluation of filter requests.

A filter request holds six lists (years, regions, states, categories,
sub-categories, segments).  For years, regions, categories and segments a null
list means "every value that occurs" (so a null field fails) and an empty list
passes nothing; for states and sub-categories a null or empty list passes
everything.  A non-empty list passes exact matches only.

Many requests are answered at once without pairing every request with every
line:

1. the clean lines are rolled up into *cells*, one per combination of the six
   filter fields (plus any extra grouping such as month or product name);
   the number of cells is bounded by the fields' cardinalities, not by the
   number of lines;
2. a request constrains some of year, region, category and segment (a list is
   given) and leaves the others open (null list).  Each request is expanded
   into the combinations of the lists it gives, with null keys for the open
   fields, tagged with the pattern (mask) of constrained fields;
3. each cell is emitted once per mask (at most 16) with the open fields set to
   null keys - only when those fields are not null, since an open list still
   requires a value - and the cells of a mask are added up again, so the open
   fields no longer multiply them;
4. one equi-join on (mask, keys) with null-safe equality pairs requests with
   the cells they keep, and the state and sub-category lists are applied to
   the joined rows.

The work is proportional to the cells each request keeps; an open list costs
nothing, an empty list yields no rows.

The best products and customers of each request are found another way, since
sales by request and name would outgrow the lines: cells are dealt by name, each
group of names answers all requests, and only its best names leave it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.ranking import rank_all, top_n_per_group
from tallyspark.operators.summaries import stack_dimensions, sum_sales

FILTER_DIMENSIONS = ("year", "region", "state", "category", "sub_category", "segment")
# Request list column per line column, for the lists whose null means "all values that occur".
REQUIRED_LISTS = {"year": "years", "region": "regions", "category": "categories", "segment": "segments"}
# Request list column per line column, for the lists whose null or empty form passes everything.
OPTIONAL_LISTS = {"state": "states", "sub_category": "sub_categories"}
#: Order lines whose names one task ranks for all requests.
LINES_PER_GROUP = 500_000
#: Amounts are handed to NumPy as two whole numbers, the multiples of this many ten-thousandths and the rest.
_LIMB = 10**9


def filter_options(lines: DataFrame, dims: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Distinct non-null values per filter dimension, numbered in ascending order.

    Years sort numerically, text by code point.
    """
    values = stack_dimensions(lines, dims, measures=()).distinct()
    numeric = [d for d in dims if dict(lines.dtypes).get(d) in ("int", "bigint")]
    sort_key = F.when(F.col("dimension").isin(*numeric), F.lpad("value", 20, "0")).otherwise(F.col("value")) \
        if numeric else F.col("value")
    return rank_all(values, [sort_key], "position", partition_by=["dimension"]).select(
        "dimension", "value", "position")


def filter_cells(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sales and line counts per combination of the filter fields (and ``extra``)."""
    return lines.groupBy(*FILTER_DIMENSIONS, *extra).agg(
        sum_sales().alias("sales"), F.count(F.lit(1)).alias("lines"))


_MASKS = range(1 << len(REQUIRED_LISTS))


def _expand_requests(requests: DataFrame) -> DataFrame:
    """One row per request and combination of its given lists; open fields have null keys.

    Repeated list elements count once and null elements match nothing.
    """
    fields = list(REQUIRED_LISTS.items())
    mask = F.lit(0)
    for bit, (_, lst) in enumerate(fields):
        mask = mask + F.when(F.col(lst).isNotNull(), F.lit(1 << bit)).otherwise(F.lit(0))
    out = requests.select("request_id", *REQUIRED_LISTS.values(), *OPTIONAL_LISTS.values(),
                          mask.alias("_mask"))
    for field, lst in fields:
        # A null list contributes one null key; an empty list contributes no row at all.
        out = out.withColumn(f"_k_{field}", F.explode(F.coalesce(
            F.array_distinct(F.array_compact(lst)), F.array(F.lit(None)))))
    return out.drop(*REQUIRED_LISTS.values())


def _cells_by_mask(cells: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Sales and line counts per mask, its keys, the optional filter fields and ``keep``.

    A cell counts for every mask whose open fields it can serve (their values are not null).
    """
    fields = list(REQUIRED_LISTS.keys())
    variants = []
    for m in _MASKS:
        keys = [F.col(f) if m & (1 << bit) else F.lit(None).cast(cells.schema[f].dataType)
                for bit, f in enumerate(fields)]
        open_ok = F.lit(True)
        for bit, f in enumerate(fields):
            if not m & (1 << bit):
                open_ok = open_ok & F.col(f).isNotNull()
        entry = F.struct(F.lit(m).alias("_mask"), *[k.alias(f"_k_{f}") for k, f in zip(keys, fields)])
        variants.append(F.when(open_ok, entry))
    exploded = cells.withColumn("_v", F.explode(F.array_compact(F.array(*variants)))).select("*", "_v.*")
    return exploded.groupBy("_mask", *[f"_k_{f}" for f in fields], *OPTIONAL_LISTS, *keep).agg(
        sum_sales().alias("sales"), F.sum("lines").alias("lines"))


def _optional_pass(field: str, lst: str):
    c = F.col(lst)
    return c.isNull() | (F.size(c) == 0) | F.coalesce(F.array_contains(c, F.col(field)), F.lit(False))


def kept_cells(cells: DataFrame, requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sales and line counts that every request keeps, by ``request_id`` and the columns ``keep``.

    There can be several rows for the same values.
    """
    reqs = _expand_requests(requests)
    expanded = _cells_by_mask(cells, keep)
    keys = ["_mask", *[f"_k_{f}" for f in REQUIRED_LISTS]]
    cond = [reqs["_mask"] == expanded["_mask"]] + [reqs[k].eqNullSafe(expanded[k]) for k in keys[1:]]
    joined = reqs.join(expanded, cond).drop(*[reqs[k] for k in keys]).drop(*keys)
    passes = F.lit(True)
    for field, lst in OPTIONAL_LISTS.items():
        passes = passes & _optional_pass(field, lst)
    return joined.where(passes).select("request_id", *keep, "sales", "lines")


def request_summaries(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: kept line count, their summed sales (0 if none) and a no-match flag."""
    kept = kept_cells(filter_cells(lines), requests)
    per_request = kept.groupBy("request_id").agg(
        F.sum("lines").alias("records"), F.sum("sales").alias("total_sales"))
    return (requests.select("request_id").join(per_request, "request_id", "left")
            .select("request_id",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("total_sales", F.lit(0)).cast("decimal(28,4)").alias("total_sales"))
            .withColumn("no_match", F.col("records") == 0))


def request_monthly(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and month with kept lines: the summed sales."""
    kept = kept_cells(filter_cells(lines, ("month",)), requests, ("year", "month"))
    return (kept.groupBy("request_id", "year", "month").agg(sum_sales().alias("sales"))
            .select("request_id", "year", "month",
                    F.make_date("year", "month", F.lit(1)).alias("month_start"), "sales"))


def _best_names(cells: pd.DataFrame, requests: pd.DataFrame, n: int) -> pd.DataFrame:
    """The n names with the largest kept sales for every request: request_id, name, sales."""
    found = {"request_id": [], "name": [], "sales": []}
    if cells.empty or requests.empty:
        return pd.DataFrame(found, dtype=object)
    cells = cells.sort_values("name", ignore_index=True)
    name, names = pd.factorize(cells["name"])
    high, low = cells["high"].to_numpy(), cells["low"].to_numpy()
    # Amounts too large for 64 bits are added as Python numbers.
    small = np.abs(high.astype(float)).sum() + len(high) < 2**62 / _LIMB
    sales = high * _LIMB + low if small else high.astype(object) * _LIMB + low
    # Cells with the same filter fields pass or fail together; code -1 is null.
    fields = [*REQUIRED_LISTS, *OPTIONAL_LISTS]
    kinds = cells[fields].drop_duplicates()
    kind = cells.groupby(fields, dropna=False, sort=False).ngroup().to_numpy()
    coded = {f: pd.factorize(kinds[f]) for f in fields}
    places = {f: {v: k for k, v in enumerate(values)} for f, (_, values) in coded.items()}
    for request in requests.to_dict("records"):
        passes = np.ones(len(kinds), bool)
        for field, column in (REQUIRED_LISTS | OPTIONAL_LISTS).items():
            codes, wanted = coded[field][0], request[column]
            if wanted is None:
                passes &= (codes >= 0) | (field in OPTIONAL_LISTS)
            elif len(wanted) or field in REQUIRED_LISTS:
                allowed = np.zeros(len(places[field]) + 1, bool)
                allowed[[places[field][v] for v in wanted if v in places[field]]] = True
                passes &= allowed[codes]
        kept = np.flatnonzero(passes[kind])
        if not len(kept):
            continue
        of = name[kept]
        first = np.flatnonzero(np.diff(of, prepend=-1))
        total = np.add.reduceat(sales[kept], first)
        if len(total) > n:
            near = np.flatnonzero(total >= np.partition(total, -n)[-n])
            total, first = total[near], first[near]
        best = np.argsort(-total, kind="stable")[:n]
        found["request_id"] += [request["request_id"]] * len(best)
        found["name"] += names[of[first[best]]].tolist()
        found["sales"] += [Decimal(int(x)).scaleb(-4) for x in total[best]]
    return pd.DataFrame(found, dtype=object)


def _request_top_names(lines: DataFrame, requests: DataFrame, name: str, n: int) -> DataFrame:
    """Per request, the n values of the column ``name`` with the largest kept sales, ties by name.

    Requests with the same lists are answered once.
    """
    groups = -(-lines.count() // LINES_PER_GROUP) or 1
    units = (F.col("sales") * 10000).cast("decimal(38,0)")
    low = units % _LIMB
    cells = filter_cells(lines.where(F.col(name).isNotNull()), (name,)).select(
        F.pmod(F.xxhash64(name), F.lit(groups)).alias("part"), F.col(name).alias("name"),
        *[F.col(f).cast("string").alias(f) for f in (*REQUIRED_LISTS, *OPTIONAL_LISTS)],
        ((units - low) / _LIMB).cast("long").alias("high"), low.cast("long").alias("low"))
    lists = [*REQUIRED_LISTS.values(), *OPTIONAL_LISTS.values()]
    asked = requests.select("request_id", *[F.sort_array(F.array_distinct(F.col(x).cast("array<string>"))).alias(x) for x in lists])
    asked = asked.withColumn("same_as", F.min("request_id").over(Window.partitionBy(*lists)))
    different = asked.where(F.col("request_id") == F.col("same_as")).drop("same_as").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    schema = T.StructType([requests.schema["request_id"], T.StructField("name", T.StringType()), T.StructField("sales", T.DecimalType(28, 4))])
    found = cells.groupBy("part").cogroup(different.groupBy("part")).applyInPandas(
        lambda names, wanted: _best_names(names, wanted, n), schema)
    best = top_n_per_group(found, ["request_id"], [F.desc("sales"), F.asc("name")], n)
    return asked.select("request_id", "same_as").join(best.withColumnRenamed("request_id", "same_as"), "same_as").select(
        "request_id", "rank", F.col("name").alias(name), "sales")


def request_top_products(lines: DataFrame, requests: DataFrame, n: int = 10) -> DataFrame:
    """Per request, the n product names with the largest kept sales."""
    return _request_top_names(lines, requests, "product_name", n)


def request_yearly(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and year with kept lines: the summed sales."""
    kept = kept_cells(filter_cells(lines), requests, ("year",))
    return kept.groupBy("request_id", "year").agg(sum_sales().alias("sales"))


def request_breakdown(lines: DataFrame, requests: DataFrame,
                      dims: Sequence[str] = ("category", "region")) -> DataFrame:
    """Per request: kept sales by each value of the given dimensions, ranked within the dimension."""
    kept = kept_cells(filter_cells(lines), requests, dims)
    per_value = (stack_dimensions(kept, dims, measures=("request_id", "sales"))
                 .groupBy("request_id", "dimension", "value").agg(sum_sales().alias("sales")))
    return rank_all(per_value, [F.desc("sales"), F.asc("value")], partition_by=["request_id", "dimension"]).select(
        "request_id", "dimension", "value", "sales", "rank")


def request_top_customers(lines: DataFrame, requests: DataFrame, n: int = 10) -> DataFrame:
    """Per request, the n customer names with the largest kept sales."""
    return _request_top_names(lines, requests, "customer_name", n)


def filter_lines(lines: DataFrame, years=None, regions=None, states=None, categories=None,
                 sub_categories=None, segments=None) -> DataFrame:
    """Lines passing one dashboard selection (Python lists, as a widget hands them over).

    For years, regions, categories and segments ``None`` means every value that
    occurs (a null field fails) and an empty list passes nothing; for states and
    sub-categories ``None`` or an empty list passes everything.  A column the
    lines do not have is not filtered, nor is a region, category or segment
    column without any value, for which there is nothing to select.
    """
    out = lines
    for field, values in (("year", years), ("region", regions), ("category", categories),
                          ("segment", segments)):
        if field not in lines.columns:
            continue
        passes = F.col(field).isNotNull() if values is None else F.col(field).isin(list(values))
        if field != "year":
            passes = passes | (lines.agg(F.count(field)).scalar() == 0)
        out = out.where(passes)
    for field, values in (("state", states), ("sub_category", sub_categories)):
        if field in lines.columns and values:
            out = out.where(F.col(field).isin(list(values)))
    return out


def filter_summary(filtered: DataFrame) -> DataFrame:
    """Matching line count, their summed sales (0 if none) and a no-match flag."""
    return filtered.agg(F.count(F.lit(1)).alias("records"),
                        F.coalesce(sum_sales(), F.lit(0).cast("decimal(28,4)")).alias("total_sales")) \
        .withColumn("no_match", F.col("records") == 0)
