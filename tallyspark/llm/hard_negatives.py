"""Hard negatives for embedding training, by exact integer scores in residue arithmetic.

An anchor's positives are the vectors of its own label that score highest with it; its hard
negatives have another label and score nearly as high as a positive.  Scores are inner
products of whole-number vectors.  They are computed modulo several small primes, so that
every sum is exact in 32-bit floating point, where matrix products are fastest, and put
together again by the Chinese remainder theorem.

Anchors and vectors meet in blocks of bounded size, each pair of blocks once.  A block returns
only its best few for each anchor, and windows over those choose the best of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.scratch import save

#: Vectors and anchors in a block, and anchors scored at once.
BLOCK = 4096
ANCHOR_BLOCK = 16384
_ANCHORS_AT_ONCE = 512
#: Components in one matrix product; longer vectors take several.
_COMPONENTS = 4096
#: Whole numbers up to this are exact in 32-bit floating point.
_EXACT = 1 << 24
_NONE = np.iinfo(np.int64).min


def choose_primes(components: int, largest: int) -> list[int]:
    """Primes whose residues give exact sums and whose product tells all scores apart.

    ``largest`` is the largest absolute value of a component.
    """
    needed = 2 * components * largest ** 2 + 1
    if needed > 1 << 56:  # a score times 100 must still fit
        raise ValueError(f"scores of {components} components up to {largest} do not fit into 64 bits")
    half = int(((_EXACT - 1) / min(components, _COMPONENTS)) ** 0.5)
    primes, product, candidate = [], 1, 2 * half + 1
    while product < needed:
        if all(candidate % d for d in range(3, int(candidate ** 0.5) + 1, 2)):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def exact_scores(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, both whole numbers."""
    total, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        # Residues around 0 are half as large and leave room for more components.
        x, y = (((m + p // 2) % p - p // 2).astype(np.float32) for m in (a, b))
        residue = np.zeros(total.shape, np.int64)
        for at in range(0, a.shape[1], _COMPONENTS):
            residue += (x[:, at:at + _COMPONENTS] @ y[:, at:at + _COMPONENTS].T).astype(np.int64)
        # The next digit of the score in the mixed system of all primes so far.
        total += (residue - total) % p * pow(product, -1, p) % p * product
        product *= p
    return np.where(total > product // 2, total - product, total)


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` best allowed scores of each row; the first of equal ones wins."""
    left, every = np.where(allowed, scores, _NONE), np.arange(len(scores))
    rows, columns = [], []
    for _ in range(n):
        at = left.argmax(axis=1)
        found = left[every, at] != _NONE
        rows.append(every[found])
        columns.append(at[found])
        left[every, at] = _NONE
    return np.concatenate(rows), np.concatenate(columns)


def whole_vectors(vectors: DataFrame, key: str, label: str, vector: str, scale: float) -> DataFrame:
    """Vectors in whole numbers, floor(scale * x): id, label, vector (packed), components, largest.

    Rows with a null label, a null vector or a component that is null or not finite are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.concatenate([[0], np.cumsum(sizes)])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            keep = np.flatnonzero(bad[before[1:]] == bad[before[:-1]])
            whole = np.floor(np.where(np.isfinite(values), values, 0) * scale)
            if len(whole) and np.abs(whole).max() >= 1 << 31:
                raise ValueError("scaled components must be below 2**31")
            whole = whole.astype("<i4")
            parts = [whole[before[k]:before[k + 1]] for k in keep]
            part = batch.take(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([x.tobytes() for x in parts], pa.binary()), pa.array(sizes[keep].astype(np.int32)),
                 pa.array([int(np.abs(x.astype(np.int64)).max(initial=0)) for x in parts], pa.int64())],
                names=["id", "label", "vector", "components", "largest"])

    full = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")).dropna()
    return full.mapInArrow(pack, "id long, label long, vector binary, components int, largest long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   scale: float = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive, with their scores.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  An
    anchor's positives are the ``positives`` best other vectors with its label.  A negative has
    another label and scores from ``least_percent`` percent of the positive's score up to that
    score; the best ``negatives`` are returned.  Of equal scores the lower key comes first.

    ``is_anchor`` is a condition on the column ``id``.  Keys are unique whole numbers, labels
    are whole numbers.  Vectors with a null, an infinite component or no label take no part;
    shorter vectors count as filled up with zeros.
    """
    rows = save(whole_vectors(vectors, key, label, vector, scale), "whole-vectors")
    n, n_anchors, components, largest = rows.agg(
        F.count("*"), F.count_if(is_anchor), F.coalesce(F.max("components"), F.lit(0)), F.coalesce(F.max("largest"), F.lit(0))).first()
    primes = choose_primes(max(components, 1), largest)
    blocks, anchor_blocks = -(-n // BLOCK) or 1, -(-n_anchors // ANCHOR_BLOCK) or 1

    def matrix(packed: pd.Series) -> np.ndarray:
        data = b"".join(x.ljust(4 * components, b"\0") for x in packed)
        return np.frombuffer(data, "<i4").reshape(len(packed), components).astype(np.int64)

    def meet(anchors: DataFrame, choose: Callable, schema: str) -> DataFrame:
        """``choose`` applied to the scores of every anchor block with every block of vectors."""
        def score(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            others = others.sort_values("id", ignore_index=True)
            b = matrix(others["vector"])
            found = []
            for at in range(0, len(some) if len(others) else 0, _ANCHORS_AT_ONCE):
                part = some.iloc[at:at + _ANCHORS_AT_ONCE].reset_index(drop=True)
                found.append(choose(part, others, exact_scores(matrix(part["vector"]), b, primes)))
            return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

        def dealt(name: str, number: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias(name)

        def every(name: str, number: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

        left = anchors.select("*", dealt("anchor_block", anchor_blocks), every("block", blocks))
        right = rows.select("id", "label", "vector", dealt("block", blocks), every("anchor_block", anchor_blocks))
        return left.groupBy("anchor_block", "block").cogroup(right.groupBy("anchor_block", "block")).applyInPandas(score, schema)

    def best_positives(anchors: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        own, their = (x["label"].to_numpy() for x in (anchors, others))
        ids, their_ids = (x["id"].to_numpy() for x in (anchors, others))
        row, column = _best(scores, (own[:, None] == their) & (ids[:, None] != their_ids), positives)
        return pd.DataFrame({"anchor_id": ids[row], "positive_id": their_ids[column], "positive_score": scores[row, column]})

    def best_negatives(anchors: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        differs = anchors["label"].to_numpy()[:, None] != others["label"].to_numpy()
        ids, their_ids = anchors["id"].to_numpy(), others["id"].to_numpy()
        chosen = anchors["positives"].tolist()
        found = []
        for k in range(positives):
            has = np.array([len(c) > k for c in chosen], bool)
            top = np.array([c[k]["positive_score"] if len(c) > k else 0 for c in chosen], np.int64)[:, None]
            near = (scores <= top) & (100 * scores >= least_percent * top) & differs & has[:, None]
            row, column = _best(scores, near, negatives)
            found.append(pd.DataFrame({
                "anchor_id": ids[row], "positive_id": [chosen[r][k]["positive_id"] for r in row], "positive_score": top[row, 0],
                "negative_id": their_ids[column], "negative_score": scores[row, column]}))
        return pd.concat(found)

    def first(found: DataFrame, by: list[str], score: str, name: str, number: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)

    anchors = rows.where(is_anchor).select("id", "label", "vector")
    near = meet(anchors, best_positives, "anchor_id long, positive_id long, positive_score long")
    near = first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = save(anchors.join(near, "id"), "anchors")
    found = meet(anchors, best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
