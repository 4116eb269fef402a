"""Hard negatives against all scores of a small table of invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from actuaria.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label string, positives int"


@pytest.mark.parametrize("size", [3, 1000, 30_000_000])
def test_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, (7, 2100)), rng.integers(-size, size, (5, 2100))
    assert (negatives.products(a, b) == a @ b.T).all()
    with pytest.raises(ValueError):
        negatives.products(a << 32, b << 32)


@pytest.mark.parametrize("held", [200, 1 << 22])
def test_against_all_scores(spark, monkeypatch, held):
    monkeypatch.setattr(negatives, "HELD", held)
    rng = np.random.default_rng(3)
    # Few different vectors, so that many scores are equal, and one label with most rows.
    vectors = rng.integers(0, 4, (300, 6)) / 4
    rows = [(k, v.tolist(), "a" if k % 3 else f"b{k % 5}", 1) for k, v in enumerate(vectors)]
    odd = [(500, None, "a", 1), (550, [0.5] * 5 + [None], "a", 1), (600, [float("nan")] * 6, "a", 1), (650, [1.0] * 6, None, 1), (700, [1.0], "a", 1), (750, [], "a", 1), (None, [1.0] * 6, "a", 1)]
    table = spark.createDataFrame(rows + rows[:120] + odd, SCHEMA).repartition(4)
    found = negatives.mine(table, F.col("vec_id") % 50 == 0, scale=256).collect()
    whole, labels, want = np.floor(vectors * 256).astype(int), np.array([r[2] for r in rows]), set()
    for a in range(0, 300, 50):
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(300), -scores))
        for p in [k for k in order if k != a and labels[k] == labels[a]][:5]:
            far = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            want |= {(a, p, n, k, scores[p], scores[k]) for n, k in enumerate(far[:3], 1)}
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert negatives.mine(table.limit(0), F.lit(True)).count() == 0
