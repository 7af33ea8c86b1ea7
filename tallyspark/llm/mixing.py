"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the words to take.  Where a source must be repeated, every
document first gets the whole copies that are certain.  The rest of the share is drawn:
a document's rank is the odds of a random number divided by the odds of its inclusion
probability, and the lowest ranks are taken until the source's words are reached.  Long
documents are drawn first, so that the many short ones make up what a long one leaves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.own_columns import set_aside
from tallyspark.llm.scratch import save

#: Steps into which the ranks of one source and size class are divided.
RANK_STEPS = 2048


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    The shares of ``weights`` (source, weight) add up to the size of all documents.  No
    target exceeds ``max_copies`` times its source; the excess goes to the other sources by
    weight.  Sources without words or with no weight get 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    totals = totals.join(weights, totals["source"].eqNullSafe(weights["_source"])).drop("_source")
    # With sources in order of their limit for a unit of weight, the level that all others
    # reach is what earlier limits leave, divided by the remaining weight.  It rises up to
    # the first source whose limit is not below it, the right one, and falls from there.
    limit = F.col("source_size") * max_copies
    totals = totals.where("weight > 0").withColumn("_fill", limit / F.col("weight"))
    # One row per source.
    after = Window.orderBy("_fill", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy("_fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.withColumn("_level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        / F.sum("weight").over(after))
    level = F.max(F.when(F.col("_fill") >= F.col("_level"), F.col("_level"))).over(everything)
    return totals.select("source", "source_size", F.least(
        limit.cast("double"), F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def _expected(docs: DataFrame, targets: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Each document with its certain copies, and the class and step of its rank for one more."""
    targets = targets.withColumnRenamed("source", "_source")
    docs = docs.join(targets, docs["source"].eqNullSafe(targets["_source"]), "left").drop("_source")
    copies = F.least(F.lit(float(max_copies)), F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("preference")).otherwise(0.0))
    docs = docs.withColumn("_expected", F.coalesce(copies, F.lit(0.0))).withColumn("_certain", F.floor("_expected"))
    chance = F.col("_expected") - F.col("_certain")
    # The random number in (0, 1) depends on the document and the seed alone.
    luck = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # rank / (1 + rank), which is in (0, 1): rank = odds(luck) / odds(chance)
    rank = luck * (1 - chance) / (luck * (1 - chance) + (1 - luck) * chance)
    return docs.withColumn(
        "_class", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(0).cast("int")).withColumn(
        "_step", F.when(F.col("_certain") >= max_copies, RANK_STEPS).otherwise(F.floor(rank * RANK_STEPS)).cast("int"))


def _draw(cells: pd.DataFrame) -> pd.DataFrame:
    """The last step to take in each size class of one source, from the longest documents down."""
    cells = cells.sort_values(["_class", "_step"], ascending=[False, True])
    missing = cells["target"].iloc[0] - cells["certain"].sum()
    expected = cells["chance"].groupby(cells["_class"]).sum()
    rows = []
    for size_class, cell in cells.groupby("_class", sort=False):
        # This class takes its own expected words and what the classes before it left over.
        later = expected[expected.index < size_class].sum()
        cell = cell[cell["_step"] < RANK_STEPS]
        taken = np.r_[0.0, cell["words"].cumsum()]
        best = int(np.argmin(np.abs(taken - (missing - later))))
        missing -= taken[best]
        rows.append((size_class, -1 if best == 0 else int(cell["_step"].iloc[best - 1])))
    out = pd.DataFrame(rows, columns=["_class", "last_step"])
    return out.assign(source=cells["source"].iloc[0])


def plan_mix(sizes: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """How to mix documents (doc_id, source, size and optionally preference) to target weights.

    Returns a small written table with a row for each source and size class: source,
    source_size, target, _class, last_step.  ``preference`` is a positive factor on a
    document's inclusion odds against others of its source; a null one counts as 1.
    """
    sizes = with_preference(sizes)
    targets = save(source_targets(sizes, weights, max_copies), "targets")
    docs = _expected(sizes, targets, max_copies, seed).where(F.col("target").isNotNull())
    cells = docs.groupBy("source", "_class", "_step").agg(
        F.first("target").alias("target"), F.sum("size").cast("double").alias("words"),
        F.sum(F.col("size") * F.col("_certain")).cast("double").alias("certain"),
        F.sum(F.col("size") * (F.col("_expected") - F.col("_certain"))).alias("chance"))
    source = sizes.schema["source"].dataType.simpleString()
    steps = cells.groupBy("source").applyInPandas(_draw, f"_class int, last_step int, source {source}")
    steps = steps.withColumnsRenamed({"source": "_source", "_class": "size_class"})
    return save(targets.join(steps, targets["source"].eqNullSafe(steps["_source"])).drop("_source"), "mix")


def with_preference(docs: DataFrame) -> DataFrame:
    given = F.coalesce(F.col("preference").cast("double"), F.lit(1.0)) if "preference" in docs.columns else F.lit(1.0)
    return docs.withColumn("preference", given)


def apply_mix(docs: DataFrame, plan: DataFrame, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` with source_size, target and ``copies``, how often the mix takes the document.

    ``docs`` needs the columns that ``plan_mix`` was given and may have others.  Documents of
    sources without a weight and documents without words are taken 0 times.  Repeated rows
    are taken alike, and runs with the same seed agree.
    """
    docs, back = set_aside(docs, "_source", "_expected", "_certain", "_class", "_step", "size_class", "last_step")
    columns = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    targets = plan.select("source", "source_size", "target").distinct()
    drawn = _expected(with_preference(docs.select(columns)), targets, max_copies, seed)
    steps = plan.select(F.col("source").alias("_source"), "size_class", "last_step")
    drawn = drawn.join(steps, drawn["source"].eqNullSafe(steps["_source"]) & (drawn["_class"] == steps["size_class"]), "left")
    copies = F.col("_certain") + F.when(F.col("_step") <= F.col("last_step"), 1).otherwise(0)
    return back(drawn.select(*columns, "source_size", "target",
                        F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies")))
