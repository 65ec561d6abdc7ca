"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm import hard_negatives
from curata.llm.hard_negatives import mine_hard_negatives

RNG = np.random.default_rng(21)


def by_comparing_all(rows: list[tuple], positives: int = 5, negatives: int = 5) -> set[tuple]:
    vectors, found = {i: [int(np.floor(256 * x)) for x in v] for i, _, v in rows}, set()
    labels = {i: label for i, label, _ in rows}
    for a in (i for i in vectors if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(v, vectors[a], strict=True)) for i, v in vectors.items() if i != a and len(v) == len(vectors[a])}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:positives]:
            near = [i for i in ranked if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("shard_values", [hard_negatives.SHARD_VALUES, 900])
def test_hard_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, shard_values):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", shard_values)
    centre = RNG.standard_normal(6)
    rows = [(i, int(RNG.integers(0, 3)), (centre + RNG.standard_normal(6)).round(1).tolist()) for i in range(400)]
    rows += [(i, i % 2, rows[0][2]) for i in range(400, 460)]  # ties
    rows += [(500, 0, [0.0] * 6), (510, 1, [1.0, 2.0]), (511, 1, [1.0, 2.5]), (512, 0, [1.0, 2.0]), (520, 7, [1.0] * 6)]
    odd = [(600, None, [1.0] * 6), (610, 1, None), (620, 1, [None] * 6), (630, 1, [float("nan")] * 6), (640, 1, []), (None, 1, [1.0] * 6)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:30]], "vec_id long, label int, embedding array<double>, shard string, high int")
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_comparing_all(rows)
    assert mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0
