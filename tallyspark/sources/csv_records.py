"""CSV records with quoted line breaks, cut from files that are still read in splits.

A line break ends a record only outside quotes, which a task cannot tell from its own split.
So each line first notes the record it belongs to in both cases: the split starts outside
quotes, or within.  The numbers of quotes in the splits before then settle which case holds.
Only records of several lines are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import scratch_path

_PLACED = ("file string, block long, line long, text string, "
           "odd boolean, start_outside long, start_inside long")
#: Stands for a record that starts before its split.
_EARLIER = -1


def _place_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line whether the quotes of its split up to its end are odd in number, and
    the line that starts its record if the split starts outside quotes, or inside."""
    split, odd, starts = None, False, [_EARLIER, _EARLIER]
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block, line = batch.column("file"), batch.column("block").to_numpy(), batch.column("line").to_numpy()
        quotes = pc.count_substring(batch.column("text"), '"').to_numpy() % 2 == 1
        other_file = pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
        ends = [*(np.flatnonzero(other_file | (block[1:] != block[:-1])) + 1).tolist(), len(block)]
        after, found = np.empty(len(block), bool), np.empty((2, len(block)), np.int64)
        begin = 0
        for end in ends:
            if (file[begin].as_py(), block[begin]) != split:
                split, odd, starts = (file[begin].as_py(), block[begin]), False, [_EARLIER, _EARLIER]
            after[begin:end] = np.logical_xor.accumulate(quotes[begin:end]) ^ odd
            before = np.concatenate([[odd], after[begin:end - 1]])
            for inside in (0, 1):
                own = np.where(before == bool(inside), line[begin:end], starts[inside])
                found[inside, begin:end] = np.maximum.accumulate(own)
                starts[inside] = found[inside, end - 1]
            odd, begin = after[end - 1], end
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after), *map(pa.array, found)],
                                         names=[*batch.schema.names, "odd", "start_outside", "start_inside"])


def _splits(lines: DataFrame) -> DataFrame:
    """Of each split: does it start inside quotes (inside), which record is open there (carried),
    and with which line the first record of its file starts (header)."""
    splits = lines.groupBy("file", "block").agg(
        F.max_by("odd", "line").cast("int").alias("odd"),
        F.max("start_outside").alias("start_outside"), F.max("start_inside").alias("start_inside"),
        F.min(F.when(F.trim("text") != "", F.col("line"))).alias("first"))
    by_file = Window.partitionBy("file").orderBy("block")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1)
    last = F.when(F.col("inside"), F.col("start_inside")).otherwise(F.col("start_outside"))
    return splits.withColumn("last", F.nullif(last, F.lit(_EARLIER))).select(
        "file", "block", "inside", "odd",
        F.last("last", ignorenulls=True).over(earlier).alias("carried"),
        F.first("first", ignorenulls=True).over(
            by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("header"))


def csv_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """The records of headed CSV files as text (column ``record``), without headers and blank lines.

    Records end with LF or CRLF.  ``encoding`` must write line breaks and quotes as ASCII does.
    Fields that hold quotes must be quoted and their quotes doubled; a file with an odd number
    of quotes fails, as its records cannot be told apart.  The lines are kept as a table below
    the checkpoint folder, so that all steps see the same splits.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.decode(F.col("value").cast("binary"), encoding).alias("text"))
    kept = scratch_path(spark, f"csv-lines-{uuid.uuid4().hex}")
    lines.mapInArrow(_place_lines, _PLACED).write.parquet(kept)
    lines = spark.read.parquet(kept)

    splits = _splits(lines)
    unclosed = splits.groupBy("file").agg(F.sum("odd").alias("odd")).where("odd % 2 = 1").select("file").first()
    if unclosed:
        raise ValueError(f"a quote is not closed in {unclosed.file}")

    start = F.when(F.col("inside"), F.col("start_inside")).otherwise(F.col("start_outside"))
    lines = lines.join(splits.drop("odd"), ["file", "block"]).withColumn(
        "start", F.coalesce(F.nullif(start, F.lit(_EARLIER)), "carried")).where("start != header")
    whole = (F.col("start") == F.col("line")) & (F.col("odd") == F.col("inside"))
    parts = lines.where(~whole).groupBy("start").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("parts"))
    records = lines.where(whole).select(F.col("text").alias("record")).union(
        parts.select(F.array_join("parts.text", "\n")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
