"""Figures that set members and their premiums beside the cost of services.

Repeated rows of one claim_id or membership_id are copies and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.functions.columns import utc_date
from actuaria.operators.sampling import draw_cutoffs, lowest_n, people_of, person_priority, rows_of_drawn
from actuaria.operators.summary import MONEY
from actuaria.session import materialize
from actuaria.study import PERSON, STUDY_YEARS, Study


def _study_claims(claims: DataFrame, study: Study, *columns: str) -> DataFrame:
    return eligible(claims, study).select("claim_id", *columns).distinct()


def _study_memberships(memberships: DataFrame, study: Study, *columns: str) -> DataFrame:
    rows = eligible(memberships.withColumnRenamed("cover_year", "report_year"), study.with_(record_types=None))
    return rows.select("membership_id", F.col("report_year").alias("study_year"), *columns).distinct()


def premium_sufficiency(claims: DataFrame, memberships: DataFrame, study: Study | None = None) -> DataFrame:
    """Cost over premium income per study year and insurer; the rows without an
    insurer hold all study insurers together."""
    study, keys = study or Study(), ["study_year", "insurer_code"]
    cost = _study_claims(claims, study, F.col("report_year").alias("study_year"), "insurer_code", "amount")
    cost = cost.groupBy(*keys).agg(F.sum("amount").cast(MONEY).alias("total_amount"))
    income = _study_memberships(memberships, study, "insurer_code", "premium")
    income = income.groupBy(*keys).agg(F.sum("premium").cast(MONEY).alias("premium_income"))
    each = income.join(cost, keys, "full").select(*keys, "premium_income", "total_amount")
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("premium_income", "total_amount")]
    together = each.groupBy("study_year").agg(*sums).withColumn("insurer_code", F.lit(None).cast("string"))
    ratio = F.when(F.col("premium_income") != 0, F.col("total_amount").cast("double") / F.col("premium_income").cast("double"))
    return each.unionByName(together).withColumn("ratio", ratio)


def claims_cover_check(claims: DataFrame, memberships: DataFrame) -> DataFrame:
    """Whether each service's person was covered that day by the insurer billed
    ('covered'), by another one only ('other insurer') or by none ('not covered');
    'unknown' where the claim lacks a number, an insurer or a date.

    Copies of a claim are merged in the step that merges its matching periods, so claims
    are shuffled only twice: by person, then by claim."""
    rows = claims.select("claim_id", *PERSON, "insurer_code", "service_date", "amount")
    periods = memberships.select(
        *[F.col(c).alias(f"member_{c}") for c in (*PERSON, "insurer_code")], "start_date", "end_date"
    ).where("member_insurer_code is not null").distinct()
    day = F.col("service_date").between(F.col("start_date"), F.col("end_date"))
    same = [F.col(c) == F.col(f"member_{c}") for c in PERSON]
    own = (F.col("insurer_code") == F.col("member_insurer_code")).cast("int")
    cover = rows.join(periods, [*same, day], "left").groupBy("claim_id", "id_number", "insurer_code", "service_date", "amount").agg(F.max(own).alias("own"))
    unknown = F.col("id_number").isNull() | F.col("insurer_code").isNull() | F.col("service_date").isNull()
    status = F.when(unknown, "unknown").when(F.col("own") == 1, "covered").when(F.col("own") == 0, "other insurer").otherwise("not covered")
    return cover.select("claim_id", "insurer_code", "service_date", "amount", status.alias("cover_status"))


def _covered(memberships: DataFrame, study: Study, *keys: str) -> DataFrame:
    """The sex, age group and distinct days covered of each member, per study year and ``keys``."""
    known = F.expr("id_number is not null and birth_date is not null and sex is not null and start_date is not null and end_date is not null")
    rows = _study_memberships(memberships.where(known), study, *PERSON, "insurer_code", "birth_date", "sex", "start_date", "end_date")
    first = F.greatest("start_date", F.make_date("study_year", F.lit(1), F.lit(1)))
    last = F.least("end_date", F.make_date("study_year", F.lit(12), F.lit(31)))
    rows = rows.withColumn("first", first).withColumn("last", last)
    # Days already covered by periods that start earlier count once.
    earlier = Window.partitionBy("study_year", *PERSON, *keys).orderBy("first", "membership_id").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("first"), F.date_add(F.max(F.when(F.col("last") >= F.col("first"), F.col("last"))).over(earlier), 1))
    rows = rows.withColumn("days", F.greatest(F.datediff("last", fresh) + 1, F.lit(0)))
    age = F.floor((F.col("study_year") - F.year("birth_date")) / 10) * 10
    group = F.struct("sex", F.greatest(F.least(age, F.lit(80)), F.lit(0)).cast("int").alias("age_from"))
    return rows.groupBy("study_year", *PERSON, *keys).agg(
        F.min(F.struct("membership_id", group.alias("of"))).alias("first_row"), F.sum("days").alias("days"))


def _member_cost(claims: DataFrame, study: Study, *keys: str) -> DataFrame:
    rows = _study_claims(claims, study, F.col("report_year").alias("study_year"), *PERSON, *keys, "amount")
    return rows.groupBy("study_year", *PERSON, *keys).agg(F.sum("amount").cast(MONEY).alias("cost"))


def risk_group_weights(claims: DataFrame, memberships: DataFrame, study: Study | None = None) -> DataFrame:
    """Members, days covered and cost of each sex and ten-year age group per study
    year, and the group's yearly cost relative to that of all members."""
    study, member = study or Study(), ["study_year", *PERSON]
    members = _covered(memberships, study).withColumn("group", F.col("first_row.of"))
    groups = members.join(_member_cost(claims, study), member, "left").groupBy("study_year", "group.sex", "group.age_from").agg(
        F.count("*").alias("members"), F.sum("days").alias("covered_days"), F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("total_amount"))
    per_year = lambda amount, days: F.when(days > 0, F.lit(365.0) * amount.cast("double") / days)
    year = Window.partitionBy("study_year")
    overall = per_year(F.sum("total_amount").over(year), F.sum("covered_days").over(year))
    groups = groups.withColumn("cost_per_year", per_year(F.col("total_amount"), F.col("covered_days"))).withColumn("overall", overall)
    return groups.withColumn("weight", F.when(F.col("overall") != 0, F.col("cost_per_year") / F.col("overall"))).drop("overall")


def premium_forecast(claims: DataFrame, memberships: DataFrame, study: Study | None = None, target: int = 2023) -> DataFrame:
    """Each service group's yearly cost per member: its mean, its yearly change along a
    straight line through the study years, and the line's value in the ``target`` year."""
    study = study or Study()
    members = materialize(_covered(memberships, study).select("study_year", *PERSON, "days"), "covered-members")
    # One row per study year; the line through them needs their number, mean and spread.
    years = members.groupBy("study_year").agg(F.sum("days").alias("days")).where("days > 0")
    whole = Window.partitionBy()
    years = years.withColumn("n", F.count("*").over(whole)).withColumn("off", F.col("study_year") - F.avg("study_year").over(whole))
    years = years.withColumn("spread", F.sum(F.col("off") * F.col("off")).over(whole)).withColumn("ahead", target - F.col("study_year") + F.col("off"))
    cost = _member_cost(claims, study, "rule_code").join(members.select("study_year", *PERSON), ["study_year", *PERSON], "left_semi")
    cost = cost.groupBy("study_year", "rule_code").agg(F.sum("cost").alias("cost")).join(years, "study_year")
    yearly = F.coalesce(F.lit(365.0) * F.col("cost").cast("double") / F.col("days"), F.lit(0.0))
    # Years without services of a group cost nothing, so they add nothing to these sums.
    lines = cost.groupBy("rule_code").agg(
        (F.sum(yearly) / F.first("n")).alias("mean_cost"),
        F.coalesce(F.sum(yearly * F.col("off")) / F.first(F.expr("nullif(spread, 0)")), F.lit(0.0)).alias("yearly_change"), F.first("ahead").alias("ahead"))
    return lines.select("rule_code", "mean_cost", "yearly_change", (F.col("mean_cost") + F.col("yearly_change") * F.col("ahead")).alias("expected_cost"))


def risk_equalisation(claims: DataFrame, memberships: DataFrame, study: Study | None = None) -> DataFrame:
    """What each insurer's members would cost at the average of their sex and age, and the
    payment (positive: received) that puts all insurers on equal terms."""
    study, member = study or Study(), ["study_year", *PERSON]
    by_insurer = materialize(_covered(memberships, study, "insurer_code").withColumnRenamed("days", "own_days"), "insurer-days")
    members = by_insurer.groupBy(*member).agg(F.min("first_row").alias("row"), F.sum("own_days").alias("days")).where("days > 0")
    members = materialize(members.select(*member, F.col("row.of").alias("group"), "days"), "equalised-members")
    rates = members.join(_member_cost(claims, study), member, "left").groupBy("study_year", "group").agg(F.sum("cost").alias("cost"), F.sum("days").alias("days"))
    year, amount = Window.partitionBy("study_year"), F.coalesce(F.col("cost"), F.lit(0)).cast("double")
    rates = rates.select("study_year", "group", (amount / F.col("days")).alias("rate"), (F.sum(amount).over(year) / F.sum("days").over(year)).alias("overall"))
    days = by_insurer.where("own_days > 0").join(members.select(*member, "group"), member)
    days = days.groupBy("study_year", "insurer_code", "group").agg(F.sum("own_days").alias("days"))
    expected = F.sum(F.col("days") * F.col("rate"))
    return days.join(rates, ["study_year", "group"]).groupBy("study_year", "insurer_code").agg(
        F.sum("days").alias("covered_days"), expected.alias("expected_amount"), (expected - F.sum(F.col("days") * F.col("overall"))).alias("transfer"))


def draw_members(claims: DataFrame, memberships: DataFrame, study: Study) -> DataFrame:
    """``study.n`` members of each year with their premium and cost, and how many members the year has."""
    keys = ["report_year", *PERSON]
    periods = _study_memberships(memberships.where("id_number is not null"), study, *PERSON, "premium").withColumnRenamed("study_year", "report_year")
    people = materialize(people_of(periods).withColumn("_prio", person_priority(study.seed, ["report_year"])), "members")
    drawn = lowest_n(people, ["report_year"], "_prio", study.n, ties=list(PERSON), store=False)
    cutoffs = materialize(draw_cutoffs(drawn), "cutoffs")
    # Periods and services of others are left out before anything is shuffled.
    premium = rows_of_drawn(periods, cutoffs, study.seed).groupBy(*keys).agg(F.sum("premium").alias("premium"))
    services = _study_claims(rows_of_drawn(eligible(claims, study), cutoffs, study.seed), study, *keys, "amount")
    cost = services.groupBy(*keys).agg(F.sum("amount").alias("cost"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)
    members = people.groupBy("report_year").agg(F.count("*").alias("members"))
    return premium.join(cost, keys, "left").join(members, "report_year").select(*keys, "members", zero("premium"), zero("cost"))


def sufficiency_of_sample(drawn: DataFrame) -> DataFrame:
    """The ratio of cost to premium that drawn members show for their year, with its standard error."""
    sums = drawn.groupBy("report_year").agg(
        F.first("members").alias("members"), F.count("*").alias("sampled_members"),
        F.sum("premium").cast(MONEY).alias("premium_income"), F.sum("cost").cast(MONEY).alias("total_amount"))
    income = F.expr("nullif(abs(cast(premium_income as double)), 0)")
    sums = sums.withColumn("ratio", F.when(F.col("premium_income") != 0, F.col("total_amount").cast("double") / F.col("premium_income").cast("double")))
    rest = F.col("cost").cast("double") - F.col("ratio") * F.col("premium").cast("double")
    spread = drawn.select("report_year", "premium", "cost").join(sums.select("report_year", "ratio"), "report_year").groupBy("report_year").agg(F.sum(rest * rest).alias("spread"))
    m, share = F.col("sampled_members"), F.col("sampled_members") / F.col("members")
    error = F.when(m > 1, F.sqrt((1 - share) * m / F.expr("nullif(sampled_members - 1, 0)") * F.col("spread")) / income)
    return sums.join(spread, "report_year").select(
        F.col("report_year").alias("study_year"), "members", "sampled_members", "premium_income", "total_amount", "ratio", error.alias("standard_error"))


def ultimate_cost_projection(claims: DataFrame, study: Study | None = None, years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Each service year's cost so far, and what it will be once late services have
    arrived as they did for earlier years (chain ladder)."""
    study = (study or Study()).with_(years=None)
    rows = _study_claims(claims, study, F.year("service_date").alias("s"), F.year(utc_date("loaded_at")).alias("loaded"), "amount")
    rows = rows.where(F.col("s").isin(list(years)) & F.col("amount").isNotNull() & (F.col("loaded") >= F.col("s")))
    # One row per service and load year: the rest works on a few rows.
    cells = rows.groupBy("s", "loaded").agg(F.sum("amount").alias("amount"))
    latest = cells.agg(F.max("loaded").alias("latest"))
    grid = cells.select("s").distinct().join(F.broadcast(latest)).select("s", "latest", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("s"))).alias("k"))
    known = cells.withColumnRenamed("s", "year")
    known = grid.join(known, (F.col("s") == F.col("year")) & (F.col("loaded") - F.col("s") <= F.col("k")), "left")
    so_far = known.groupBy("s", "latest", "k").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("c"))
    after = F.lead("c").over(Window.partitionBy("s").orderBy("k"))
    steps = so_far.withColumn("next", after).where("next is not null").groupBy("k").agg(F.sum("c").alias("c"), F.sum("next").alias("next"))
    factor = F.when(F.col("c") == 0, 1.0).otherwise(F.col("next").cast("double") / F.col("c").cast("double"))
    steps = steps.select(F.col("k").alias("step"), factor.alias("f"))
    now = so_far.where("k = latest - s").select("s", "k", F.col("c").alias("reported_amount"))
    ahead = now.join(steps, F.col("step") >= F.col("k"), "left").groupBy("s", "reported_amount").agg(F.coalesce(F.product("f"), F.lit(1.0)).alias("development_factor"))
    ultimate = F.col("reported_amount").cast("double") * F.col("development_factor")
    return ahead.select(F.col("s").alias("service_year"), "reported_amount", "development_factor", ultimate.alias("ultimate_amount"),
                        (ultimate - F.col("reported_amount").cast("double")).alias("outstanding_amount"))
