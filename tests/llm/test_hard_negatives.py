import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import hard_negatives as HN

SCHEMA = "vec_id long, embedding array<float>, label int, id string, positives int"


def by_hand(rows, anchors):
    """Every result by plain sorting."""
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, *_ in rows
              if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, v, label in usable:
        if not anchors(i):
            continue
        order = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, w, other in usable)
        for score, j, _ in [o for o in order if o[2] == label and o[1] != i][:5]:
            near = [o for o in order if o[2] != label and -80 * score <= -100 * o[0] <= -100 * score][:5]
            found |= {(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(near, 1)}
    return found


def test_matches_plain_sorting_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(HN, "BLOCK", 60)
    monkeypatch.setattr(HN, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0.3, 0.4, 12).tolist(), int(rng.integers(3)), "", 0) for i in range(300)]
    # Ties: many copies of one vector.  Odd rows: nulls, infinite numbers, a short vector, no label.
    rows += [(i, rows[0][1], i % 3, "", 0) for i in range(300, 360)]
    rows += [(400, None, 1, "", 0), (401, [None, 1.0], 1, "", 0), (402, [float("inf")] * 12, 1, "", 0),
             (403, [float("nan")] * 12, 1, "", 0), (404, [1.0, 1.0], 1, "", 0), (405, [1.0] * 12, None, "", 0), (406, [], 2, "", 0)]
    found = HN.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0).collect()
    expected = by_hand(rows, lambda i: i % 5 == 0)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_empty_table(spark):
    assert HN.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0).count() == 0


@pytest.mark.parametrize("components,largest", [(1, 1), (64, 200), (768, 5000), (9000, 30000)])
def test_scores_are_exact(components, largest):
    rng = np.random.default_rng(components)
    a, b = (rng.integers(-largest, largest + 1, (5, components)) for _ in range(2))
    a[0] = b[0] = largest
    b[1] = -largest
    primes = HN.choose_primes(components, largest)
    assert (HN.exact_scores(a, b, primes) == a @ b.T).all()


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(ValueError):
        HN.choose_primes(1000, 1 << 30)
