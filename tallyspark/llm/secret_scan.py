"""Secret scans of document histories with a ledger of scanned contents.

Every version of every document is addressed by the hash of its content.  The ledger holds
what was found in each content under each version of the rules, so a scan reads only
contents that these rules have not seen, each once, and then joins the findings back to all
documents and versions that have the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text_columns import match_spans


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, a literal that each match contains if there is one, and
    the group whose length must reach ``least`` characters."""

    kind: str
    pattern: str
    literal: str | None = None
    group: int = 0
    least: int = 1


#: Rules in the order in which kinds are listed.  Change RULES_VERSION with them.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None, 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", "PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", "gh"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}", "AIza"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ"),
    Rule("url_login", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{1,100}@", "://"),
)
RULES_VERSION = 1
_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _find(text: Column, order: int, rule: Rule) -> Column:
    group = F.lit(rule.group) if rule.group else None
    kept = F.filter(match_spans(text, rule.pattern, group), lambda m: F.length(m["value"]) >= rule.least)
    spans = F.transform(kept, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    present = F.rlike(text, F.lit(rule.pattern))
    if rule.literal:
        present = F.contains(text, F.lit(rule.literal)) & present
    return F.when(present, spans.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def find_secrets(text: Column) -> Column:
    """All secrets in a text by start and order of kind: array of start, order, end, kind."""
    found = [_find(text, order, rule) for order, rule in enumerate(RULES)]
    return F.array_sort(F.concat(*found))


def scan_versions(versions: DataFrame, ledger_dir: str, text: str = "text") -> DataFrame:
    """``versions`` with ``blob``, the address of the content, and ``secrets``, as ``find_secrets`` has them.

    Each row is one version of a document; a null text is empty and repeated rows stay.
    Other columns are kept unless they are named like the new ones.
    ``ledger_dir`` is the ledger's Parquet folder on shared storage, made by the first scan;
    new findings are appended.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    versions = versions.drop("secrets").withColumn("blob", F.sha2(content, 256))
    schema = f"blob string, rules_version int, secrets {_SPANS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger_dir)
    ledger = spark.read.schema(schema).parquet(ledger_dir)
    seen = ledger.where(F.col("rules_version") == RULES_VERSION)
    unseen = versions.select("blob", content.alias("text")).join(seen.select("blob"), "blob", "left_anti")
    blobs = unseen.groupBy("blob").agg(F.first("text").alias("text"))
    blobs.select("blob", F.lit(RULES_VERSION).alias("rules_version"), find_secrets(F.col("text")).alias("secrets")).write.mode(
        "append").parquet(ledger_dir)
    ledger = spark.read.schema(schema).parquet(ledger_dir)
    # Two scans at once may both have added a content; their findings are equal.
    found = ledger.where((F.col("rules_version") == RULES_VERSION) & (F.size("secrets") > 0)).select(
        "blob", "secrets").dropDuplicates(["blob"])
    return versions.join(found, "blob", "left").withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_SPANS)))


def redact(text: str, secrets: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with every secret replaced by a mark; secrets that overlap get one mark."""
    source = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        before = F.when(span["start"] >= done["at"], F.concat(
            F.substring(source, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], before).alias("text"))

    return F.when(F.size(secrets) == 0, source).otherwise(F.aggregate(
        secrets, start, step, lambda done: F.concat(done["text"], F.substring(source, done["at"] + 1, F.length(source)))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
