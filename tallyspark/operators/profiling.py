"""Data-quality profiles of raw and clean order lines.

Each profile is one or two aggregates.  Per-column figures are computed for all
columns in a single pass and then unpivoted, so profiling a wide table costs
one scan rather than one per column.  Statistics that feed a second step (fences,
bin ranges) are one-row aggregates attached as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from tallyspark.functions.parsing import MISSING_TOKENS, null_if_missing
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.operators.ranking import top_n

QUARTILES = (0.25, 0.5, 0.75)


def _unpivot(row_agg: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``{field}__{name}`` into one row per name."""
    entries = [F.struct(F.lit(n).alias("column"),
                        *[F.col(f"`{f}__{n}`").alias(f) for f in fields]) for n in names]
    return row_agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def preview_rows(df: DataFrame, order_by: Sequence[Column], n: int = 5,
                 position_col: str = "position") -> DataFrame:
    """The first n rows in the given order, numbered from 1 (reverse the order for a tail)."""
    return top_n(df, list(order_by), n, position_col).select(position_col, *df.columns)


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """n rows drawn without replacement, reproducible for a seed.

    Every row gets a pseudo-random key from a hash of the seed and the row; the
    n smallest keys win.  Each partition keeps only its n best candidates, so
    the draw costs one scan and a tiny final merge.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_draw", key).orderBy("_draw", *df.columns).limit(n).drop("_draw")


def dataset_overview(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("rows"),
                     F.lit(len(lines.columns)).cast("int").alias("columns"),
                     F.min("order_date").alias("first_date"),
                     F.max("order_date").alias("last_date"))


def type_family(dtype) -> str:
    if isinstance(dtype, (IntegerType, LongType, DecimalType)) or dtype.typeName() in ("double", "float", "short", "byte"):
        return "numeric"
    if isinstance(dtype, DateType) or dtype.typeName().startswith("timestamp"):
        return "datetime"
    return "categorical"


def column_info(df: DataFrame) -> DataFrame:
    """Type, type family and non-null count of every column, in one scan."""
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"non_null__{f.name}") for f in df.schema.fields])
    meta = F.create_map(*[x for f in df.schema.fields
                          for x in (F.lit(f.name), F.struct(F.lit(f.dataType.simpleString()).alias("t"),
                                                            F.lit(type_family(f.dataType)).alias("f")))])
    out = _unpivot(counts, [f.name for f in df.schema.fields], ["non_null"])
    return out.select("column", meta[F.col("column")]["t"].alias("data_type"),
                      meta[F.col("column")]["f"].alias("family"), "non_null")


def numeric_summary(values: DataFrame, value_col: str, label: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of one column.

    Quartiles are exact (linear interpolation between neighbouring ranks) and
    computed without gathering all distinct values in one task.
    """
    v = F.col(value_col).cast("double")
    q = exact_quantiles(values, value_col, QUARTILES)
    return values.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    ).select(F.lit(label).alias("series"), "count", "mean", "std", "min",
             *[F.lit(x).cast("double").alias(name) for x, name in zip(q, ("q25", "median", "q75"))], "max")


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its count."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]
    per_value = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                 .where(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    per_column = per_value.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("t"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, ord int")
    return (names.join(per_column, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                    F.col("t.value").alias("top"),
                    F.coalesce(F.col("t.n"), F.lit(0)).cast("bigint").alias("freq")))


def missing_values(raw: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing count and percentage per column: null, or a missing token in text.

    With ``only_missing``, columns without missing values are left out.
    """
    def missing(f) -> Column:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            return F.count_if(c.isNull() | c.isin(*MISSING_TOKENS))
        return F.count_if(c.isNull())
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[missing(f).alias(f"missing__{f.name}") for f in raw.schema.fields])
    rows = agg.select("_rows")
    out = _unpivot(agg, [f.name for f in raw.schema.fields], ["missing"])
    if only_missing:
        out = out.where("missing > 0")
    total = rows.scalar()
    return out.select("column", "missing",
                      F.try_divide(F.col("missing") * 100.0, total.cast("double")).alias("missing_pct"))


def duplicate_count(raw: DataFrame, load_columns: Sequence[str] = ("extract_id", "loaded_at")) -> DataFrame:
    """Row count, exact repeats and repeats ignoring the load columns.

    Text values that are missing tokens count as null and nulls equal each
    other.  Exact distinct rows are counted first; content-distinct rows are
    then counted from those, so the second shuffle moves already-distinct rows.
    """
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    nulled = raw.withColumns({c: null_if_missing(c) for c in text})
    content = [c for c in nulled.columns if c not in load_columns]
    exact = nulled.groupBy(*nulled.columns).agg(F.count(F.lit(1)).alias("_n"))
    by_content = exact.groupBy(*content).agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_n").alias("_n"))
    return by_content.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("_exact"),
        F.count(F.lit(1)).alias("_content"),
    ).select("rows", (F.col("rows") - F.col("_exact")).alias("exact_repeats"),
             (F.col("rows") - F.col("_content")).alias("content_repeats"))


def bin_of(value: Column, low: Column, width: Column, bins: int) -> Column:
    """The bin whose bounds ``low + bin * width`` hold a value; the last one holds all above."""
    # The quotient may be rounded across a bound, so the value is compared with the bounds themselves.
    near = F.floor((value - low) / width).cast("int")
    exact = near + F.when(value < low + near * width, -1).when(value >= low + (near + 1) * width, 1).otherwise(0)
    return F.greatest(F.least(exact, F.lit(bins - 1)), F.lit(0))


def sales_histogram(lines: DataFrame, bins: int = 40, col: str = "sales") -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; empty bins included.

    The range is a one-row aggregate attached as scalar subqueries; a zero-width
    range is widened by 0.5 on each side.  A bin includes its lower bound, and the last one
    the maximum as well.
    """
    v = F.col(col).cast("double")
    rng = lines.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo0, hi0 = rng.select("lo").scalar(), rng.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    counts = (lines.where(F.col(col).isNotNull())
              .select(bin_of(v, lo, width, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("lines")))
    spark = lines.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.withColumns({"lower": lo + F.col("bin") * width,
                               "upper": lo + (F.col("bin") + 1) * width})
    return (frame.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
            .where(lo0.isNotNull()))


def box_fences(lines: DataFrame, whisker: float = 1.5, col: str = "sales") -> DataFrame:
    """One row: q1, median, q3, iqr and the lower and upper fences (exact quartiles)."""
    q1, median, q3 = exact_quantiles(lines, col, QUARTILES)
    spark = lines.sparkSession
    row = spark.range(1).select(*[F.lit(x).cast("double").alias(n)
                                  for x, n in ((q1, "q1"), (median, "median"), (q3, "q3"))])
    return row.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lower_fence", F.col("q1") - whisker * F.col("iqr")) \
        .withColumn("upper_fence", F.col("q3") + whisker * F.col("iqr"))


def sales_box_stats(lines: DataFrame, whisker: float = 1.5, col: str = "sales") -> DataFrame:
    fences = box_fences(lines, whisker, col)
    lf, uf = fences.select("lower_fence").scalar(), fences.select("upper_fence").scalar()
    v = F.col(col).cast("double")
    stats = lines.agg(F.min(F.when(v >= lf, v)).alias("lower_whisker"),
                      F.max(F.when(v <= uf, v)).alias("upper_whisker"),
                      F.count_if((v < lf) | (v > uf)).alias("outliers"))
    return stats.select(*[fences.select(c).scalar().alias(c) for c in ("q1", "median", "q3", "iqr")],
                        "lower_whisker", "upper_whisker", "outliers")


def sales_outliers(lines: DataFrame, whisker: float = 1.5, col: str = "sales") -> DataFrame:
    """Every line beyond the fences with ``side`` low or high; lines are not removed."""
    fences = box_fences(lines, whisker, col)
    lf, uf = fences.select("lower_fence").scalar(), fences.select("upper_fence").scalar()
    v = F.col(col).cast("double")
    side = F.when(v < lf, F.lit("low")).when(v > uf, F.lit("high"))
    return lines.withColumn("side", side).where(F.col("side").isNotNull())


def approx_quartiles(lines: DataFrame, col: str = "sales", accuracy: int = 10000) -> DataFrame:
    """Exact count and one-pass approximate quartiles (rank error about 1/accuracy)."""
    v = F.col(col).cast("double")
    q = F.percentile_approx(v, list(QUARTILES), accuracy)
    return lines.agg(F.count(v).alias("count"), q.alias("q")).select(
        "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"))


def describe_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, min, interpolated quartiles and max of date columns, as whole days.

    The rows are counted by day first, so the ranks are found among calendar days.  A mean or
    quartile within a day is that day.  A column without dates has count 0 and nulls.
    """
    entries = [F.struct(F.lit(c).alias("column"), F.unix_date(c).cast("bigint").alias("day")) for c in columns]
    per_day = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("day is not null")
               .groupBy("column", "day").agg(F.count(F.lit(1)).alias("n")))
    column = Window.partitionBy("column")
    per_day = per_day.withColumns({"last": F.sum("n").over(column.orderBy("day")), "total": F.sum("n").over(column)})

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("last") > rank, F.col("day")))

    def quantile(p: float) -> Column:
        place = (F.col("total") - 1) * F.lit(p)
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        return F.floor(low + F.max(place - F.floor(place)) * (high - low))

    total, count = F.sum(F.col("day") * F.col("n")), F.sum("n")
    figures = {"mean": (total - F.pmod(total, count)) / count, "min": F.min("day"),
               **{name: quantile(p) for name, p in zip(("q25", "median", "q75"), QUARTILES, strict=True)},
               "max": F.max("day")}
    per_column = per_day.groupBy("column").agg(
        count.alias("count"), *[F.date_from_unix_date(day.cast("int")).alias(name) for name, day in figures.items()])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(per_column, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), *figures)
