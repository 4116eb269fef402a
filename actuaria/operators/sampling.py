"""Exact, repeatable samples of people.

Every sample is uniform over people, without replacement, of exactly
``min(n, people)`` members per group (a report year, or a year and insurer).
People are ordered by an MD5 priority of the seed and their key, so a draw
depends only on the data and the seed, never on partitioning or retries.

Scale notes
-----------
* Picking one row per person is an aggregate (``min`` over a struct led by
  the row priority, one per seed when several draws share a scan).  Spark
  aggregates partially before the shuffle, so a hot person holding a third
  of all rows still sends one row per task.
* Keeping the ``n`` lowest priorities per year never sorts a whole year in
  one task.  Priorities are bucketed by their leading hex digits; a tiny
  per-(group, bucket) count table (groups x 16**digits rows, a bound fixed by
  the parameters, not the data) gives each bucket's running total; buckets
  wholly inside the first ``n`` pass without sorting, and only the one
  boundary bucket per group is ranked.  For small ``n`` a window with a
  per-task group limit is cheaper and is used instead.
* People are drawn from their keys before any of their rows is picked, so
  text columns are shuffled for drawn people only.
* Fetching every row of the drawn people never joins the fact table to the
  roster: a person is drawn exactly when their draw key is at most the
  group's cutoff key, so rows are filtered in place against a one-row-per-
  group broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.functions.columns import priority, year_start
from actuaria.operators.joins import null_safe_join
from actuaria.session import materialize
from actuaria.study import PERSON, Study

# Up to this n the window form (with its pre-shuffle group limit) is used.
WINDOW_LIMIT = 1000
# Leading hex digits of the priority used as a bucket: 16**3 = 4096 buckets.
BUCKET_DIGITS = 3

SAMPLE_COLUMNS = (
    "report_year", "id_type", "id_number", "insurer_code", "insurer_name", "regime",
    "activity_code", "activity_name", "amount", "rule_code", "rule_name", "activity_desc",
)


def lowest_n(
    df: DataFrame,
    groups: Sequence[str],
    prio: str,
    n: int | Column,
    ties: Sequence[str] = (),
    method: str = "auto",
    bucket_digits: int = BUCKET_DIGITS,
    store: bool = True,
) -> DataFrame:
    """Keep, within each group, the ``n`` rows with the smallest ``prio``.

    ``prio`` is a lowercase hex string; ``ties`` break equal priorities.
    ``n`` is a number, or a column that depends only on the group columns
    (one size per group, e.g. a sample-size key).  ``method`` is
    ``"window"``, ``"bucket"`` or ``"auto"`` (window up to WINDOW_LIMIT).
    Both methods return the same rows.  ``store=False`` skips storing the
    candidates when they are already cheap to recompute (read from a stored
    table with only projections on top).
    """
    groups = list(groups)
    order = [F.col(prio)] + [F.col(t).asc_nulls_first() for t in ties]
    if isinstance(n, int):
        if n <= 0:
            return df.limit(0)
        if method == "auto":
            method = "window" if n <= WINDOW_LIMIT else "bucket"
        n = F.lit(n)
    elif method == "auto":
        method = "bucket"
    if method == "window":
        w = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    if method != "bucket":
        raise ValueError(f"unknown method {method!r}")

    # The candidates are read three times below (counts, whole buckets, the
    # boundary bucket); storing them once in the shared folder computes them
    # once and cuts the lineage back to the fact table.
    if store:
        df = materialize(df, "draw-candidates")
    bucketed = df.withColumn("_bucket", F.substring(F.col(prio), 1, bucket_digits))
    keys = groups + ["_bucket"]
    # Small by construction: at most (#groups x 16**bucket_digits) rows.
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn("_n", n)
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bounds = (
        counts.withColumn("_before", F.sum("_cnt").over(running) - F.col("_cnt"))
        .where(F.col("_before") < F.col("_n"))
        .select(*keys, "_before", "_n", (F.col("_before") + F.col("_cnt") <= F.col("_n")).alias("_whole"))
    )
    joined = null_safe_join(bucketed, F.broadcast(bounds), keys, "inner")
    whole = joined.where(F.col("_whole"))
    edge = joined.where(~F.col("_whole"))
    w = Window.partitionBy(*keys).orderBy(*order)
    edge = edge.withColumn("_rn", F.row_number().over(w)).where(
        F.col("_before") + F.col("_rn") <= F.col("_n")
    ).drop("_rn")
    return whole.unionByName(edge).select(*df.columns)


def person_priority(seed: str, groups: Sequence[str]) -> Column:
    """Draw priority of a person within its group (year, or year and insurer)."""
    return priority(seed, "person", *groups, *PERSON)


def people_of(rows: DataFrame, groups: Sequence[str] = ("report_year",)) -> DataFrame:
    """The distinct people of each group: key columns only."""
    return rows.select(*groups, *[k for k in PERSON if k not in groups]).distinct()


def pick_rows(
    rows: DataFrame,
    draws: Sequence[tuple[str, Column]],
    groups: Sequence[str] = ("report_year",),
    row_parts: Sequence[str] = ("claim_id",),
    columns: Sequence[str] = SAMPLE_COLUMNS,
    row_ties: Sequence[str] = (),
) -> DataFrame:
    """One row per group and person with, for each draw, the person's picked
    row as struct column ``_pick<i>``, their services and their summed amount.

    A draw is a seed and the condition under which a row takes part in it;
    the pick is null where none does.  All draws share one scan and one
    shuffle.
    """
    keys = list(groups) + [k for k in PERSON if k not in groups]
    # Struct fields after the priority decide ties, so the tie columns lead.
    packed = [c for c in dict.fromkeys(list(row_ties) + list(columns)) if c not in keys]
    picks = [
        F.min(F.when(taken, F.struct(priority(seed, "row", *row_parts).alias("_row_prio"), *packed))).alias(f"_pick{i}")
        for i, (seed, taken) in enumerate(draws)
    ]
    return rows.groupBy(*keys).agg(
        *picks, F.count(F.lit(1)).alias("_services"), F.sum(F.col("amount").cast("decimal(28,2)")).alias("_person_total")
    )


def draw_by_size(
    rows: DataFrame,
    seeds: dict[int, str],
    groups: Sequence[str] = ("report_year",),
    row_parts: Sequence[str] = ("claim_id",),
    columns: Sequence[str] = SAMPLE_COLUMNS,
    row_ties: Sequence[str] = (),
    method: str = "auto",
    people: DataFrame | None = None,
) -> DataFrame:
    """For each sample size and its seed, draw that many people per group and
    keep one row each, stacked with a ``sample_size`` column.

    People are drawn from their key columns first.  Only rows of drawn people
    are then shuffled, so the cost of the wide text columns grows with the
    sample, not with the population.  ``people`` is a stored table of the
    groups' distinct people, if there is one already.
    """
    groups = list(groups)
    keys = groups + [k for k in PERSON if k not in groups]
    stored = people is not None
    each = [
        F.struct(F.lit(n).cast("bigint").alias("sample_size"), person_priority(seed, groups).alias("_prio"))
        for n, seed in seeds.items()
    ]
    ranked = (people if stored else people_of(rows, groups)).select(*keys, F.inline(F.array(*each)))
    n = next(iter(seeds)) if len(seeds) == 1 else F.col("sample_size")
    drawn = lowest_n(ranked, ["sample_size", *groups], "_prio", n, ties=list(PERSON), method=method, store=not stored)

    key = F.struct(F.col("_prio").alias("p"), *PERSON)
    cutoffs = drawn.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(
        *[F.max(F.when(F.col("sample_size") == size, key)).alias(f"_cut{i}") for i, size in enumerate(seeds)]
    )
    same_group = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    taken = [
        F.struct(person_priority(seed, groups).alias("p"), *PERSON) <= F.col(f"_cut{i}")
        for i, seed in enumerate(seeds.values())
    ]
    # One row per group (a year, or a year and insurer).
    theirs = rows.join(F.broadcast(cutoffs), same_group).where(reduce(or_, taken))
    picks = pick_rows(theirs, list(zip(seeds.values(), taken, strict=True)), groups, row_parts, columns, row_ties)
    sized = [F.struct(F.lit(size).cast("bigint").alias("sample_size"), F.col(f"_pick{i}").alias("_pick")) for i, size in enumerate(seeds)]
    return picks.select(*keys, F.inline(F.array(*sized))).where(F.col("_pick").isNotNull()).select(
        "sample_size", *[F.col(c) if c in keys else F.col("_pick")[c].alias(c) for c in columns]
    )


def draw_one_record(rows: DataFrame, n: int, seed: str, **how) -> DataFrame:
    """Draw ``n`` people per group and keep one row each.

    The kept row is the person's row with the lowest MD5 of
    'seed/row/enc(row_parts...)'; ``row_ties`` order rows of equal priority.
    ``how``: as in ``draw_by_size``.
    """
    return draw_by_size(rows, {n: seed}, **how).drop("sample_size")


def sample_one_record(claims: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """``n`` eligible people per report year, one whole eligible claim each."""
    return draw_one_record(eligible(claims, study), study.n, study.seed, method=method)


def sample_per_insurer(claims: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """``n`` eligible people per report year within each insurer, one claim each.

    The insurer is part of the draw's group and of the person's priority, so
    each insurer gets an independent draw; a person may appear under two.
    """
    return draw_one_record(
        eligible(claims, study), study.n, study.seed,
        groups=("report_year", "insurer_code"), method=method,
    )


def sample_roster(rows: DataFrame, n: int, seed: str, years=None, method: str = "auto") -> DataFrame:
    """``n`` distinct people per report year, drawn from ``rows``."""
    if years is not None:
        rows = rows.where(F.col("report_year").isin(list(years)))
    people = rows.select("report_year", *PERSON).distinct()
    ranked = people.withColumn("_prio", person_priority(seed, ["report_year"]))
    drawn = lowest_n(ranked, ["report_year"], "_prio", n, ties=list(PERSON), method=method)
    return drawn.select("report_year", year_start("report_year").alias("year_start"), *PERSON)


def rows_of_roster(rows: DataFrame, roster: DataFrame, null_safe: bool = False) -> DataFrame:
    """Every row of ``rows`` whose year and person are on the roster.

    A semi join: repeated rows stay repeated and only the row's columns come
    back.  With ``null_safe=False`` a roster person with a null part matches
    nothing, as in an SQL equi-join.  The roster has at most n rows per year;
    Spark broadcasts it when small and shuffles otherwise.
    """
    keys = ["report_year", *PERSON]
    r = roster.select(*keys)
    if null_safe:
        return null_safe_join(rows, r, keys, "left_semi")
    return rows.join(r, keys, "left_semi")


def draw_cutoffs(drawn: DataFrame, groups: Sequence[str] = ("report_year",), prio: str = "_prio") -> DataFrame:
    """The largest draw key (priority, then person) drawn in each group.

    A person is drawn exactly when their key is at most their group's
    cutoff, so this one-row-per-group table replaces the whole roster.
    """
    return drawn.groupBy(*groups).agg(F.max(F.struct(F.col(prio).alias("p"), *[F.col(k) for k in PERSON])).alias("_cut"))


def rows_of_drawn(
    rows: DataFrame, cutoffs: DataFrame, seed: str, groups: Sequence[str] = ("report_year",), null_safe: bool = False
) -> DataFrame:
    """Every row of ``rows`` whose person was drawn in its group.

    Each row's person priority is recomputed from its own key and compared
    with the group's cutoff (broadcast: one row per group), so the fact
    table is filtered in place and never shuffled by person, and a hot
    person costs no more than any other.  ``rows`` must be the rows the draw
    was made from.  With ``null_safe=False`` people with a null part match
    nothing, as in an SQL equi-join.
    """
    groups = list(groups)
    mine = F.struct(person_priority(seed, groups).alias("p"), *[F.col(k) for k in PERSON])
    # One row per group (a year, or a year and insurer).
    j = rows.join(F.broadcast(cutoffs), groups)
    keep = mine <= F.col("_cut")
    if not null_safe:
        keep = keep & F.col("id_type").isNotNull() & F.col("id_number").isNotNull()
    return j.where(keep).select(*rows.columns)


def drawn_rows(rows: DataFrame, n: int, seed: str, null_safe: bool = False, method: str = "auto") -> DataFrame:
    """All rows of the ``n`` people per report year drawn from ``rows``."""
    people = rows.select("report_year", *PERSON).distinct().withColumn("_prio", person_priority(seed, ["report_year"]))
    drawn = lowest_n(people, ["report_year"], "_prio", n, ties=list(PERSON), method=method)
    return rows_of_drawn(rows, draw_cutoffs(drawn), seed, null_safe=null_safe)


def add_to_draw(drawn: DataFrame | None, arriving: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """The people that ``study`` draws per year, each with their picked row as ``claim``, given
    those drawn from earlier claims (``drawn``, as returned before) and the arriving ones.

    Someone among the ``n`` lowest priorities of all people is among the ``n`` lowest of
    those seen so far, from their first claim on.  So nobody drawn later was ever left
    out, and the result equals a draw over all claims.  Claims that arrive twice change nothing.
    """
    rows, keys = eligible(arriving, study), ["report_year", *PERSON]
    people = people_of(rows) if drawn is None else people_of(rows).union(drawn.select(*keys)).distinct()
    ranked = people.withColumn("_prio", person_priority(study.seed, ["report_year"]))
    lowest = lowest_n(ranked, ["report_year"], "_prio", study.n, ties=list(PERSON), method=method)
    cutoffs = materialize(draw_cutoffs(lowest), "cutoffs")
    theirs = rows_of_drawn(rows, cutoffs, study.seed, null_safe=True)
    picks = pick_rows(theirs, [(study.seed, F.lit(True))]).select(*keys, F.col("_pick0").alias("claim"))
    if drawn is None:
        return picks
    kept = rows_of_drawn(drawn, cutoffs, study.seed, null_safe=True)
    return kept.union(picks).groupBy(*keys).agg(F.min("claim").alias("claim"))


FULL_HISTORY_COLUMNS = (
    "year_start", "report_year", "id_type", "id_number", "insurer_code", "regime",
    "activity_code", "amount", "service_date", "rule_code", "rule_name",
)


def sample_full_history(claims: DataFrame, n: int, seed: str, years, method: str = "auto") -> DataFrame:
    """All of the year's claims of each roster person, repeats kept."""
    in_years = claims.where(F.col("report_year").isin(list(years)))
    kept = drawn_rows(in_years, n, seed, method=method)
    return kept.withColumn("year_start", year_start("report_year")).select(*FULL_HISTORY_COLUMNS)


def sample_distinct_history(claims: DataFrame, n: int, seed: str, years, method: str = "auto") -> DataFrame:
    """The full-history sample with rows equal in every output column collapsed."""
    return sample_full_history(claims, n, seed, years, method=method).distinct()
