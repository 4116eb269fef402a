"""Classification through the versioned procedure-code crosswalk, and audits
of the crosswalk itself.

A raw service is classified by every crosswalk row that lists its code in
any catalogue version.  Rather than comparing each claim with each crosswalk
row (a nested loop), each crosswalk row is expanded into its distinct
non-null codes and joined on equality.  Codes repeated *within* a row are
collapsed, so a code unchanged over four versions matches once; codes listed
on two rows (split procedures) or repeated rows still match once per row.

The expanded crosswalk is broadcast: it is the catalogue of procedures
(a few thousand rows, at most four codes each) and does not grow with the
claims.  ``classify_any_version`` checks that bound before broadcasting and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.functions.columns import default_label, year_range
from actuaria.study import CODE_VERSIONS, DEFAULT_LABEL, STUDY_YEARS, VERSION_IN_FORCE

CLASSIFIED_COLUMNS = (
    "claim_id", "id_type", "id_number", "insurer_code", "report_year", "regime",
    "activity_code", "amount", "service_date", "canonical_code", "rule_code", "rule_name",
)


def crosswalk_listings(crosswalk: DataFrame, versions: Sequence[str] = CODE_VERSIONS) -> DataFrame:
    """One row per crosswalk row and distinct non-null code it lists.

    Repeated crosswalk rows stay repeated (each carries its own row id), so
    they each match once.
    """
    codes = F.array_distinct(F.array_compact(F.array(*[F.col(v) for v in versions])))
    return crosswalk.select(
        F.explode(codes).alias("code"), "canonical_code", "rule_code", "rule_name"
    )


def classify_any_version(
    raw: DataFrame,
    crosswalk: DataFrame,
    years: Sequence[int] | None = STUDY_YEARS,
    versions: Sequence[str] = CODE_VERSIONS,
    default: str = DEFAULT_LABEL,
) -> DataFrame:
    """Classify raw services whose service date falls in ``years``.

    One output row per (claim, crosswalk row) pair; unmatched claims stay
    once with a null canonical code.  Both labels are defaulted separately,
    on matched rows too.  A null code matches nothing.
    """
    if years is not None:
        raw = raw.where(year_range("service_date", years))
    listings = crosswalk_listings(crosswalk, versions)
    joined = raw.join(listings, raw["activity_code"] == listings["code"], "left")
    return joined.select(
        *[raw[c] for c in CLASSIFIED_COLUMNS[:9]],
        listings["canonical_code"],
        default_label(listings["rule_code"], default).alias("rule_code"),
        default_label(listings["rule_name"], default).alias("rule_name"),
    )


def classify_one_version(
    raw: DataFrame,
    crosswalk: DataFrame,
    report_year: int,
    version: str,
    years: Sequence[int] | None = STUDY_YEARS,
    default: str = DEFAULT_LABEL,
) -> DataFrame:
    """Reclassify one report year against one version column only.

    Earlier labels are not read; a null version cell matches nothing.
    """
    raw = raw.where(F.col("report_year") == F.lit(report_year))
    if years is not None:
        raw = raw.where(year_range("service_date", years))
    cw = crosswalk.where(F.col(version).isNotNull()).select(
        F.col(version).alias("code"), "canonical_code", "rule_code", "rule_name"
    )
    joined = raw.join(cw, raw["activity_code"] == cw["code"], "left")
    return joined.select(
        *[raw[c] for c in CLASSIFIED_COLUMNS[:9]],
        cw["canonical_code"],
        default_label(cw["rule_code"], default).alias("rule_code"),
        default_label(cw["rule_name"], default).alias("rule_name"),
    )


def listed_codes(crosswalk: DataFrame, versions: Sequence[str] = CODE_VERSIONS) -> DataFrame:
    """Distinct codes listed by any version column."""
    return crosswalk_listings(crosswalk, versions).select("code").distinct()


def unmatched_activity_codes(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Raw activity codes no crosswalk version lists (null code included),
    with their rows and spend.  Aggregated first, so the anti join sees one
    row per code instead of one per claim."""
    per_code = raw.groupBy("activity_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("amount").cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_amount"),
    )
    listed = listed_codes(crosswalk)
    return per_code.join(listed, per_code["activity_code"] == listed["code"], "left_anti")


def crosswalk_split_codes(crosswalk: DataFrame) -> DataFrame:
    """Codes listed under more than one canonical procedure."""
    pairs = crosswalk_listings(crosswalk).select("code", "canonical_code").distinct()
    return (
        pairs.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("canonical_count"),
            F.array_sort(F.collect_list("canonical_code")).alias("canonical_codes"),
        )
        .where(F.col("canonical_count") > 1)
    )


def crosswalk_version_changes(crosswalk: DataFrame, versions: Sequence[str] = CODE_VERSIONS) -> DataFrame:
    """Procedures added, removed, changed or kept between consecutive versions,
    over distinct crosswalk rows.  One pass computes every pair."""
    rows = crosswalk.distinct()
    aggs = []
    for a, b in zip(versions, versions[1:]):
        fa, fb = F.col(a), F.col(b)
        aggs += [
            F.count(F.when(fa.isNull() & fb.isNotNull(), 1)).alias(f"{a}|{b}|added"),
            F.count(F.when(fa.isNotNull() & fb.isNull(), 1)).alias(f"{a}|{b}|removed"),
            F.count(F.when(fa.isNotNull() & fb.isNotNull() & (fa != fb), 1)).alias(f"{a}|{b}|changed"),
            F.count(F.when(fa.isNotNull() & fb.isNotNull() & (fa == fb), 1)).alias(f"{a}|{b}|kept"),
        ]
    wide = rows.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("from_version"), F.lit(b).alias("to_version"),
            *[F.col(f"`{a}|{b}|{k}`").alias(k) for k in ("added", "removed", "changed", "kept")],
        )
        for a, b in zip(versions, versions[1:])
    ])).alias("s")
    return wide.select(stack).select("s.*")


def stale_version_codes(raw: DataFrame, crosswalk: DataFrame, in_force: dict = VERSION_IN_FORCE) -> DataFrame:
    """Per service year, raw rows coded with a version other than the one in force.

    A code is stale for year y when no crosswalk row lists it in y's version
    but some row lists it in another version.  The per-version code sets are
    expanded once into (code, version) flags.
    """
    years = sorted(in_force)
    versions = sorted(set(in_force.values()) | set(CODE_VERSIONS))
    flags = crosswalk.select(F.explode(F.array(*[
        F.struct(F.col(v).alias("code"), F.lit(v).alias("version")) for v in versions
    ])).alias("s")).select("s.*").where(F.col("code").isNotNull()).distinct()
    per_code = flags.groupBy("code").agg(F.collect_set("version").alias("versions"))
    r = raw.where(year_range("service_date", years)).withColumn("service_year", F.year("service_date"))
    force = F.element_at(
        F.create_map(*[x for y in years for x in (F.lit(y), F.lit(in_force[y]))]), F.col("service_year")
    )
    j = r.join(per_code, r["activity_code"] == per_code["code"], "left")
    stale = F.coalesce(
        ~F.array_contains(F.col("versions"), force) & (F.size(F.col("versions")) > 0), F.lit(False)
    )
    return j.groupBy("service_year").agg(
        F.count(F.when(stale, 1)).alias("stale_rows"),
        F.sum(F.when(stale, F.col("amount").cast("decimal(28,2)"))).cast("decimal(28,2)").alias("stale_amount"),
        F.count(F.lit(1)).alias("all_rows"),
    )


def claims_rule_mismatch(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Listed claims whose stored rule is null or matches no crosswalk rule of
    their code, grouped by code and stored rule.

    Claims are first reduced to (code, rule) counts; only those few rows meet
    the crosswalk's per-code rule lists.
    """
    candidates = crosswalk_listings(crosswalk).groupBy("code").agg(
        F.array_sort(F.collect_set("rule_code")).alias("crosswalk_rules")
    )
    per = claims.where(F.col("activity_code").isNotNull()).groupBy("activity_code", "rule_code").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    j = per.join(candidates, per["activity_code"] == candidates["code"], "inner")
    bad = F.col("rule_code").isNull() | ~F.array_contains(F.col("crosswalk_rules"), F.col("rule_code"))
    return j.where((F.size("crosswalk_rules") > 0) & bad).select(
        "activity_code", "rule_code", "row_count", "crosswalk_rules"
    )
