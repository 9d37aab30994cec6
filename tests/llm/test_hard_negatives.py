"""Hard negatives, against a plain calculation over all rows."""

import random

import pytest
from pyspark.sql import functions as F

from querela.llm import hard_negatives
from querela.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, vector array<long>, label int, extra string"


def plain(rows: list[tuple], positives: int = 5, negatives: int = 10) -> set[tuple]:
    rows = [r for r in rows if None not in r[:3] and None not in r[1]]
    found = set()
    for anchor, own, label, _ in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other, _ in rows if i != anchor and len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("size", [1, 1 << 25])
def test_equals_plain_calculation(spark, monkeypatch, size):
    """With many small trees; the second time with numbers too large for floating point."""
    for name, value in {"LEAF": 4, "FAN_OUT": 3, "TREE": 50, "QUERIES": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(3)
    rows = [(i, [rng.randint(-9, 20) * size for _ in range(5)], rng.randint(0, 3), "x") for i in range(300)]
    rows += [(300 + i, rows[i % 40][1], rng.randint(0, 3), "x") for i in range(80)]  # equal vectors: ties
    rows += [(400, [size, 0], 1, "x"), (410, [2 * size, size], 1, "x"), (411, [size, 0], 2, "x"), (420, [0] * 5, 1, "x"),
             (None, [size] * 5, 1, "x"), (430, None, 1, "x"), (440, [size, None, size, 1, 1], 1, "x"), (450, [size] * 5, None, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows)
    assert len(found) > 500


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).collect() == []
