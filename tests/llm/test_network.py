"""The toxicity network's gradients against small differences, and what it does with few or no labels."""

import random

import numpy as np
import pytest

from actuaria.llm import toxicity


def test_gradients():
    net, rng = toxicity.Network(1), np.random.default_rng(1)
    net.w = {k: v.astype(np.float64) + rng.normal(0, 0.1, v.shape) * (k in ("base", "look")) for k, v in net.w.items() if k not in ("words", "grams")}
    gates = rng.normal(0.3, 0.4, (2, 9, 3 * toxicity.HIDDEN))
    ids = np.array([[0, 3, 5, 1], [2, 8, -1, -1], [7, 7, 4, -1]])  # -1 fills short windows
    weight = np.array([1.0, -2.0, 0.5])
    loss = lambda: float(net.forward(gates, ids) @ weight)
    _, kept = net.forward(gates, ids, keep=True)
    found, by_gates = net.gradients(gates, ids, kept, weight)
    for values, gradient in [*((net.w[k], found[k]) for k in ("out", "base", "look", "back")), (gates, by_gates)]:
        for at in rng.choice(values.size, min(values.size, 25), replace=False):
            place, step = np.unravel_index(at, values.shape), 1e-6
            values[place] += step
            above = loss()
            values[place] -= 2 * step
            slope = (above - loss()) / (2 * step)
            values[place] += step
            assert gradient[place] == pytest.approx(slope, abs=1e-5)


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rated = toxicity.rate(docs, toxicity.learn(docs, labels)).collect()
    assert [r.score for r in rated] == [0.5, 0.5]
    assert toxicity.rate(docs.limit(0), toxicity.learn(docs.limit(0), labels)).count() == 0
