"""Models meet their quality bars; estimates are consistent."""

from actuaria.plans import estimation
from actuaria.sources.tables import read_table
from actuaria.study import Study


def test_bootstrap_interval_contains_mean(spark, sf001):
    rows = estimation.bootstrap_spend_interval(read_table(spark, sf001, "claims"), Study(n=200), replicates=100).collect()
    assert len(rows) == 5
    for r in rows:
        assert r["ci_low"] <= r["sample_mean"] <= r["ci_high"] and r["replicates"] == 100
