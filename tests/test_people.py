"""Identities, episodes and publishable cells on rows made up for the test."""

from datetime import date
from decimal import Decimal

from actuaria.operators import people
from tests.test_premiums import MEMBERS, claims


def test_identities_join_through_others(spark):
    def row(k, id_type, number, born, sex="F"):
        return (str(k), 2020, id_type, number, born and date(born, 1, 1), sex, "EPS002", "C", None, None, None)

    rows = [row(1, "TI", "7", 2000), row(2, "CC", "7 ", 2000), row(3, "CC", "7 ", 2001), row(4, "PA", " 7", 2001),  # a chain
            row(5, "CE", "7", 1950), row(6, "CE", "7", None), row(7, "PA", "8", 2000), row(8, "CC", "8", 2000, None), row(9, "CC", None, 2000)]
    table = spark.createDataFrame(rows + rows[:3], MEMBERS)
    found = {(r.id_type, r.id_number): (r.person_id_type, r.person_id_number, r.identities) for r in people.member_identities(table).collect()}
    chain = ("PA", " 7", 3)
    assert found == {("TI", "7"): chain, ("CC", "7 "): chain, ("PA", " 7"): chain, ("CE", "7"): ("CE", "7", 1), ("PA", "8"): ("PA", "8", 1), ("CC", "8"): ("CC", "8", 1)}
    assert people.member_identities(table.limit(0)).count() == 0


def test_episodes_end_after_thirty_days(spark):
    day = lambda month, d, amount, rule: {"service_date": date(2020, month, d), "amount": amount and Decimal(amount), "rule_code": rule}
    services = claims(spark, day(1, 1, 10, "NT2"), day(1, 31, 10, "NT1"), day(1, 31, None, None), day(3, 2, 5, None), day(5, 1, None, "NT9"), {"claim_id": "0", **day(1, 1, 10, "NT2")},
                      {"id_number": None}, {"service_date": None}, {"regime": "S"})
    found = sorted(tuple(r)[2:] for r in people.care_episodes(services).collect())
    assert found == [(date(2020, 1, 1), date(2020, 1, 31), 3, 20, "NT1"), (date(2020, 3, 2), date(2020, 3, 2), 1, 5, None), (date(2020, 5, 1), date(2020, 5, 1), 1, None, "NT9")]


def test_small_cells_are_merged(spark):
    cell = lambda n, start, **of: [{"id_number": str(start + k), "amount": Decimal(1), **of} for k in range(n)]
    services = claims(spark, *cell(5, 0, rule_code="A", activity_code="1"), *cell(3, 0, rule_code="A", activity_code="2"), *cell(3, 2, rule_code="A", activity_code=None),
                      *cell(4, 0, rule_code=None, activity_code="4"), *cell(4, 0, rule_code="B", activity_code="4"), *cell(2, 8, insurer_code="EPS005"), *cell(9, 0, report_year=2017))
    found = {tuple(r) for r in people.publishable_summary(services).collect()}
    # Activities 2 and null have 3 people each, 5 together; the rest is 4 people, and 6 with the other insurer's.
    assert found == {(4, 2020, "EPS002", "A", "1", 5, 5, 5), (3, 2020, "EPS002", "A", None, 5, 6, 6), (1, 2020, None, None, None, 6, 10, 10)}
