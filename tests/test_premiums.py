"""Members, premiums and late services, on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from actuaria import reports
from actuaria.operators import metrics, premiums
from actuaria.sources.catalog import check_file, is_folder
from actuaria.sources.tables import CLAIMS_SCHEMA
from actuaria.study import Study

MEMBERS = (
    "membership_id string, cover_year int, id_type string, id_number string, birth_date date, sex string, "
    "insurer_code string, regime string, start_date date, end_date date, premium decimal(18,2)"
)


def claims(spark, *rows):
    base = dict.fromkeys(CLAIMS_SCHEMA.names) | {
        "report_year": 2020, "service_date": date(2020, 5, 1), "id_type": "CC", "id_number": "1", "insurer_code": "EPS002",
        "regime": "C", "record_type": 2, "loaded_at": datetime(2020, 6, 1),
    }
    full = [base | {"claim_id": str(k)} | r for k, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in CLAIMS_SCHEMA.names) for r in full], CLAIMS_SCHEMA)


def member(k, year=2020, number="1", insurer="EPS002", start=(1, 1), end=(12, 31), premium=100, born=1985, sex="F"):
    return (k, year, "CC", number, date(born, 1, 1), sex, insurer, "C", date(year, *start), date(year, *end), Decimal(premium))


def test_sufficiency_counts_copies_once(spark):
    cost = claims(spark, {"claim_id": "a", "amount": Decimal(30)}, {"claim_id": "a", "amount": Decimal(30)}, {"amount": Decimal(20), "insurer_code": "EPS005"})
    rows = premiums.premium_sufficiency(cost, spark.createDataFrame([member("m"), member("m")], MEMBERS)).collect()
    assert {(r.insurer_code, r.premium_income, r.total_amount, r.ratio) for r in rows} == {
        ("EPS002", 100, 30, 0.3), ("EPS005", None, 20, None), (None, 100, 50, 0.5)}


def test_cover_status(spark):
    services = claims(spark, {"claim_id": "in"}, {"claim_id": "late", "service_date": date(2020, 9, 1)},
                      {"claim_id": "other", "insurer_code": "EPS005"}, {"claim_id": "unknown", "service_date": None}, {"claim_id": "in"})
    cover = spark.createDataFrame([member("a", end=(6, 30)), member("b", start=(2, 1), end=(6, 30))], MEMBERS)
    got = sorted((r.claim_id, r.cover_status) for r in premiums.claims_cover_check(services, cover).collect())
    assert got == [("in", "covered"), ("late", "not covered"), ("other", "other insurer"), ("unknown", "unknown")]


def test_cover_check_gathers_copies_and_periods_in_one_step(spark):
    services = claims(spark, {"claim_id": "a"}, {"claim_id": "a"}, {"claim_id": "b", "id_number": None}, {"claim_id": "b", "id_number": None},
                      {"claim_id": "c", "insurer_code": None}, {"claim_id": "d", "amount": None}, {"claim_id": "d", "amount": Decimal(5)})
    cover = spark.createDataFrame([member("a"), member("a"), member("b", number=None), member("c", insurer=None)], MEMBERS)
    checked = premiums.claims_cover_check(services, cover)
    plan = checked._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("Exchange" in line and "claim_id" in line for line in plan) == 1
    got = sorted((r.claim_id, str(r.amount), r.cover_status) for r in checked.collect())
    assert got == [("a", "None", "covered"), ("b", "None", "unknown"), ("c", "None", "unknown"), ("d", "5.00", "covered"), ("d", "None", "covered")]


def test_risk_groups_count_overlapping_days_once(spark):
    cover = [member("a", end=(1, 10)), member("b", start=(1, 6), end=(1, 20)), member("c", number="2", born=1930, sex="M", end=(1, 20))]
    rows = premiums.risk_group_weights(claims(spark, {"amount": Decimal(40)}), spark.createDataFrame(cover, MEMBERS)).collect()
    got = {(r.sex, r.age_from, r.members, r.covered_days, r.total_amount, r.cost_per_year, r.weight) for r in rows}
    assert got == {("F", 30, 1, 20, 40, 730.0, 2.0), ("M", 80, 1, 20, 0, 0.0, 0.0)}


def test_projection_adds_what_arrived_late_before(spark):
    paid = lambda year, loaded, amount: {"service_date": date(year, 3, 1), "loaded_at": datetime(loaded, 6, 1), "amount": Decimal(amount)}
    rows = premiums.ultimate_cost_projection(claims(spark, paid(2018, 2018, 100), paid(2018, 2019, 50), paid(2019, 2019, 200))).collect()
    assert sorted((r.service_year, r.reported_amount, r.development_factor, r.ultimate_amount) for r in rows) == [
        (2018, 150, 1.0, 150.0), (2019, 200, 1.5, 300.0)]


def test_rules_without_amounts_have_no_growth_row(spark):
    rows = claims(spark, {"rule_code": "A"}, {"rule_code": "B", "amount": Decimal(5)})
    assert {(r.rule_code, r.report_year) for r in metrics.yearly_spend_growth(rows).collect()} == {("B", 2020), ("B", 2021)}


def test_years_without_people_are_listed(spark):
    rows = metrics.person_year_retention(claims(spark, {})).collect()
    assert sorted((r.report_year, r.people, r.retention) for r in rows) == [(2019, 0, None), (2020, 1, 0.0), (2021, 0, None), (2022, 0, None)]


def test_a_year_of_no_spend_has_no_share(spark):
    rows = claims(spark, {"amount": Decimal(5)}, {"amount": Decimal(-5), "insurer_code": "EPS005"})
    assert {r.spend_share for r in metrics.insurer_year_share(rows, Study()).collect()} == {None}


def test_one_bad_part_refuses_a_delivery(spark, tmp_path):
    good = claims(spark, {})
    good.write.parquet(f"{tmp_path}/delivery")
    assert check_file(spark, f"{tmp_path}/delivery") is None and is_folder(spark, f"{tmp_path}/delivery")
    good.drop("amount").write.mode("append").parquet(f"{tmp_path}/delivery")
    assert "amount" in check_file(spark, f"{tmp_path}/delivery")


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/claims.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/claims.parquet")
    assert reports.streaming_dedup_claims(spark, str(tmp_path)).count() == rows.select("claim_id").distinct().count()


def test_forecast_follows_the_trend(spark):
    years = [member(f"m{y}", y) for y in (2018, 2019, 2020)]
    paid = lambda year, amount, rule="NT1": {"report_year": year, "amount": Decimal(amount), "rule_code": rule}
    # 2020 has 366 covered days, so its cost is given for 366 days; rule NT2 has costs in one year only.
    services = claims(spark, paid(2018, 100), paid(2019, 200), {**paid(2020, "366"), "amount": Decimal(366) * 300 / 365}, paid(2019, 30, "NT2"), {**paid(2019, 999), "id_number": "9"})
    got = {r.rule_code: (r.mean_cost, r.yearly_change, r.expected_cost) for r in premiums.premium_forecast(services, spark.createDataFrame(years, MEMBERS)).collect()}
    assert got["NT1"] == pytest.approx((200, 100, 600), abs=0.01) and got["NT2"] == pytest.approx((10, 0, 10)) and len(got) == 2


def test_equalisation_pays_for_costly_members(spark):
    cover = [member("a", end=(1, 10)), member("b", number="2", insurer="EPS005", end=(1, 10)), member("c", number="3", insurer="EPS005", born=1930, end=(1, 20))]
    services = claims(spark, {"amount": Decimal(40)}, {"id_number": "3", "amount": Decimal(360)}, {"id_number": "9", "amount": Decimal(999)})
    got = {r.insurer_code: (r.covered_days, r.expected_amount, r.transfer) for r in premiums.risk_equalisation(services, spark.createDataFrame(cover, MEMBERS)).collect()}
    # The young cost 2 a day, the old 18, all together 10.
    assert got == {"EPS002": (10, 20.0, -80.0), "EPS005": (30, 380.0, 80.0)}


def test_sampled_ratio_and_its_error(spark):
    cover = spark.createDataFrame([member("a"), member("b", number="2"), member("c", number="3", premium=200)], MEMBERS)
    drawn = premiums.draw_members(claims(spark, {"amount": Decimal(40)}, {"id_number": "9", "amount": Decimal(999)}), cover, Study(n=10))
    (r,) = premiums.sufficiency_of_sample(drawn).collect()
    assert (r.members, r.sampled_members, r.premium_income, r.total_amount, r.ratio, r.standard_error) == (3, 3, 400, 40, 0.1, 0.0)
    (one,) = premiums.sufficiency_of_sample(premiums.draw_members(claims(spark), cover, Study(n=1))).collect()
    assert (one.members, one.sampled_members, one.ratio, one.standard_error) == (3, 1, 0.0, None)
    two = [(2020, "CC", "1", 4, Decimal(100), Decimal(40)), (2020, "CC", "2", 4, Decimal(100), Decimal(0))]
    (r,) = premiums.sufficiency_of_sample(spark.createDataFrame(two, "report_year int, id_type string, id_number string, members long, premium decimal(28,2), cost decimal(28,2)")).collect()
    # Rests of 20 and -20: the root of (1 - 2/4) * 2/1 * 800, over 200.
    assert r.standard_error == pytest.approx(800**0.5 / 200)
