"""Streaming jobs over order-line extracts arriving as Parquet files.

Extract files land in a folder in load order.  Every job reads them with the
file stream source, cleans each row with the same expressions as the batch
cleaning, and keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.

* ``start_prepared_lines`` drops repeated lines with streaming de-duplication
  (state keyed by the line's content, kept in the state store for as long as
  repeats can arrive) and appends clean lines to a Parquet table through the
  exactly-once file sink.
* ``start_daily_sales`` de-duplicates the same way and keeps per-day totals in
  streaming aggregation state; every micro-batch publishes the days it changed
  under ``version=<batch id>``, which a retried batch rewrites.
* ``start_late_lines`` keeps each line's earliest and latest load time in the state
  store.  Every micro-batch adds the totals of lines not seen before to one table and
  the lines that have come late to another, so its work grows with the new files only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.calendar import line_calendar_columns
from tallyspark.operators.cleaning import LINE_COLUMNS, PREPARED_COLUMNS, content_key_columns, typed_lines

LATE_AFTER_DAYS = 8


def read_order_line_stream(spark: SparkSession, source: str, schema,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw order-line files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Typed rows with sales and order date present (the row-wise cleaning steps)."""
    return typed_lines(raw).where(F.col("sales").isNotNull() & F.col("order_date").isNotNull())


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def start_prepared_lines(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append each line once to the prepared Parquet table at ``sink``."""
    lines = (clean_stream(raw).dropDuplicates(content_key_columns())
             .select(*LINE_COLUMNS).withColumns(line_calendar_columns("order_date"))
             .select(*PREPARED_COLUMNS))
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _trigger(writer, available_now, processing_time).start()


def start_daily_sales(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Maintain daily sales totals and line counts of distinct clean lines."""
    totals = (clean_stream(raw).dropDuplicates(content_key_columns())
              .groupBy("order_date")
              .agg(F.sum("sales").cast("decimal(28,4)").alias("sales"), F.count(F.lit(1)).alias("lines")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/version={batch_id}")

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _trigger(writer, available_now, processing_time).start()


def read_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published total of every day."""
    latest = spark.read.parquet(sink).groupBy("order_date").agg(
        F.max_by(F.struct("sales", "lines"), "version").alias("day"))
    return latest.select("order_date", "day.*")


def late_deadline(order_date: Column) -> Column:
    """00:00 UTC of the order day plus the allowed delay, independent of session time zone."""
    return F.timestamp_seconds((F.unix_date(order_date) + LATE_AFTER_DAYS).cast("long") * 86400)


def start_late_lines(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Maintain daily totals of distinct clean lines, and a quarantine table of late ones, below ``sink``.

    Extracts can arrive in any order, so a quarantined line may turn out to have been on time:
    it is then added again with its earlier load time (see ``quarantined_lines``).
    """
    delivered = clean_stream(raw).withColumn("seen_at", F.current_timestamp())  # one value for each micro-batch
    lines = delivered.groupBy(*content_key_columns(), "sales").agg(
        F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        (F.min("seen_at") == F.max("seen_at")).alias("new"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        totals = batch.where("new").groupBy("order_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(28,4)").alias("sales"))
        totals.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/totals/version={batch_id}")
        late = batch.where(F.col("last_loaded_at") >= late_deadline(F.col("order_date")))
        late.select(*content_key_columns(), "sales", "loaded_at").write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/quarantine/version={batch_id}")
        batch.unpersist()

    writer = (lines.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _trigger(writer, available_now, processing_time).start()


def quarantined_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The lines that were late even at their earliest load time, with that time."""
    late = spark.read.parquet(f"{sink.rstrip('/')}/quarantine").groupBy(*content_key_columns(), "sales").agg(
        F.min("loaded_at").alias("loaded_at"))
    return late.where(F.col("loaded_at") >= late_deadline(F.col("order_date"))).select(*LINE_COLUMNS, "loaded_at")


def late_line_summary(spark: SparkSession, sink: str) -> DataFrame:
    """Per order day: counts and sales of lines on time, which are all that are not late, and of late ones."""
    lines = spark.read.parquet(f"{sink.rstrip('/')}/totals").select(
        "order_date", "lines", "sales", F.lit(0).alias("late_lines"), F.lit(0).cast("decimal(28,4)").alias("late_sales"))
    late = quarantined_lines(spark, sink).select(
        "order_date", F.lit(0), F.lit(0).cast("decimal(28,4)"), F.lit(1), F.col("sales").cast("decimal(28,4)"))
    sums = {c: F.sum(c) for c in ("lines", "sales", "late_lines", "late_sales")}
    return lines.union(late).groupBy("order_date").agg(
        (sums["lines"] - sums["late_lines"]).alias("on_time_lines"),
        (sums["sales"] - sums["late_sales"]).cast("decimal(28,4)").alias("on_time_sales"),
        sums["late_lines"].alias("late_lines"), sums["late_sales"].cast("decimal(28,4)").alias("late_sales"))
