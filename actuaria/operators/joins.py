"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where nulls match nulls (``<=>``), keeping one
    copy of each key column.  Spark still plans it as a hash or sort-merge
    join on the keys.  Full and right joins are refused, as the kept key
    columns are the left ones."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"join type {how!r} would lose keys of the right side")
    # Own names for the right keys: both sides may come from the same table.
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in cols})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in cols])
    return left.join(right, same, how).drop(*[f"_right_{c}" for c in cols])
