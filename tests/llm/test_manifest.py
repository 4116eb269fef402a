"""The manifest against a plain tree over invented rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from actuaria.llm.manifest import digest, fold, manifest

SCHEMA = "doc_id long, source string, text string, tree int, place string"


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def root(nodes):
    while len(nodes) > 1:
        nodes = [joined(nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def told(*values):
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def proven(spark, rows, levels):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return manifest(table, leaf, F.when(F.col("doc_id") % 3 == 0, digest(F.lit("changed"))), levels).collect()


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_against_one_tree(spark, levels):
    # A source of many blocks, a missing one, single rows, a null text and a row that comes three times.
    rows = [(k, "big" if k < 700 else [None, "é", "z", f"s{k}"][k % 4], None if k % 7 == 0 else f"text é {k}", 1, "x") for k in range(800)]
    rows += [(701, None, "twice", 1, "x")] * 3
    found, by_source = proven(spark, rows, levels), {}
    for r in rows:
        by_source.setdefault(r[1], []).append((r[0], told(*r[:3])))
    subroots = {s: root([leaf for _, leaf in sorted(own)]) for s, own in by_source.items()}
    top = root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    leaves = {(leaf, subroots[s]) for s, own in by_source.items() for _, leaf in own}
    assert len(found) == len(rows) and {(r.leaf, r.subroot) for r in found} == leaves
    for r in found:
        assert r.root == top == fold(r.leaf, r.proof)
        assert (r.folded_root == top) == (r.doc_id % 3 != 0)


def test_small_tables(spark):
    (r,) = proven(spark, [(1, None, None, None, None)], 3)
    assert r.leaf == r.subroot == r.root == r.folded_root == told(1, None, None) and r.proof == ""
    assert proven(spark, [], 3) == []
