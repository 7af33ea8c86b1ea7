"""Clean order lines kept as a table, to which new extracts are added without cleaning the old ones again.

Every line carries a digest of its business fields, and the table is bucketed by it.  Lines of
a new extract are dealt to the buckets, where repeats meet and are compared with the digests that
lie there, so only the new lines are shuffled, and only once.  The table then equals what cleaning
all extracts together would give.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import (
    LINE_COLUMNS,
    PREPARED_COLUMNS,
    add_line_calendar,
    content_key_columns,
    line_partitions,
    typed_lines,
)
from tallyspark.session import scratch_path

_DIGEST = "content"


def content_digest() -> Column:
    """A digest (16 bytes) of all fields whose equality makes two delivered rows the same line; null differs from any text."""
    texts = [F.col(c).cast("string") for c in content_key_columns()]
    return F.unhex(F.md5(F.concat_ws("|", *[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])))


class LineTable:
    """A table of clean lines in the shared checkpoint folder, known to the session that made it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"clean_lines_{uuid.uuid4().hex}"
        self.path = scratch_path(spark, self.name.replace("_", "-"))
        self.buckets = 0
        self.filled = False

    def new_lines(self, raw: DataFrame) -> DataFrame:
        """Clean lines of raw ones that the table does not have yet, each once, with their digest."""
        # The first extract settles how many buckets there are.
        self.buckets = self.buckets or line_partitions(raw)
        lines = typed_lines(raw).where(F.col("sales").isNotNull() & F.col("order_date").isNotNull())
        # Lines are dealt before they are compared: a table of whole lines in every reading task would not fit its memory.
        lines = lines.select(*LINE_COLUMNS, content_digest().alias(_DIGEST)).repartition(self.buckets, _DIGEST).distinct()
        if self.filled:
            lines = lines.join(self.spark.table(self.name).select(_DIGEST), _DIGEST, "left_anti")
        return lines.select(*LINE_COLUMNS, _DIGEST)

    def add(self, raw: DataFrame) -> None:
        """Clean raw lines and add those that the table does not have yet."""
        lines = self.new_lines(raw)
        lines.write.mode("append").format("parquet").bucketBy(self.buckets, _DIGEST).option("path", self.path).saveAsTable(self.name)
        self.filled = True

    def lines(self) -> DataFrame:
        """All clean lines with their calendar attributes."""
        return add_line_calendar(self.spark.read.parquet(self.path)).select(*PREPARED_COLUMNS)


def file_states(spark: SparkSession, *paths: str) -> dict[str, tuple]:
    """Length and time of change of all files below some paths."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return {r["path"]: (r["length"], r["modificationTime"]) for r in files.select("path", "length", "modificationTime").collect()}


#: Tables of this process by application and raw path, with the raw files they were made from and their own.
_KNOWN: dict[tuple[str, str], tuple[LineTable, dict, dict]] = {}


def kept_clean_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """The clean lines of a Parquet table of raw lines, cleaned once for each state of its files.

    New files are added to what was cleaned before; if a file has changed or is gone, all are
    cleaned again.  So is everything when the kept table itself was removed.
    """
    key = (spark.sparkContext.applicationId, raw_path)
    files = file_states(spark, raw_path)
    table, seen, own = _KNOWN.get(key, (None, {}, {}))
    if table and not _intact(table, own):
        table, seen = None, {}
    if table and any(files.get(path) != state for path, state in seen.items()):
        table, seen = None, {}
    fresh = [path for path in files if path not in seen]
    if not table or fresh:
        table = table or LineTable(spark)
        raw = spark.read.parquet(raw_path)
        table.add(spark.read.schema(raw.schema).parquet(*fresh) if seen else raw)
        _KNOWN[key] = (table, files, file_states(spark, table.path))
    return table.lines()


def _intact(table: LineTable, own: dict) -> bool:
    try:
        return file_states(table.spark, table.path) == own
    except AnalysisException:  # the folder is gone
        return False
