"""The study cohort: report years, record types, regime and insurers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.study import Study


def cohort_filter(study: Study) -> Column:
    """One conjunction of the study's predicates.

    Values compare exactly as stored (``'c'`` is not the contributory regime)
    and a null never passes.  Every predicate is a plain comparison or a short
    literal IN list, so all of them are pushed down to the Parquet scan.
    """
    cond = None
    parts = []
    if study.years is not None:
        parts.append(F.col("report_year").isin(list(study.years)))
    if study.record_types is not None:
        parts.append(F.col("record_type").isin(list(study.record_types)))
    if study.regime is not None:
        parts.append(F.col("regime") == F.lit(study.regime))
    if study.insurers is not None:
        parts.append(F.col("insurer_code").isin(list(study.insurers)))
    for p in parts:
        cond = p if cond is None else cond & p
    # A null comparison is null, and ``where`` drops null, so null rows fail.
    return cond if cond is not None else F.lit(True)


def eligible(claims: DataFrame, study: Study) -> DataFrame:
    """Rows of the study cohort, filtered before any person's row is picked."""
    return claims.where(cohort_filter(study))
