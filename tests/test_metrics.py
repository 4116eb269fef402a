"""Hand-made edge cases for the actuarial figures."""

import datetime
import decimal

from actuaria.operators import metrics
from actuaria.sources.tables import CLAIMS_SCHEMA

D = decimal.Decimal


# Made-up claims for the test; not real people or services.
def claim(cid, year, id_type, number, amount, rule="NT1", code="A1"):
    return (cid, year, datetime.date(year, 6, 1), id_type, number, "EPS002", "Ins", "C", 2, code, "Name",
            "Desc", "PROCEDIMIENTO", rule, "Rule", None if amount is None else D(amount),
            datetime.datetime(year, 7, 1))


def test_top_cost_ties_put_null_parts_first(spark):
    rows = [claim("a", 2019, "CC", "2", "50.00"), claim("b", 2019, None, "9", "50.00"),
            claim("c", 2019, "CC", None, "50.00"), claim("d", 2019, "CC", "1", "10.00")]
    out = metrics.top_cost_persons(spark.createDataFrame(rows, CLAIMS_SCHEMA), k=3).orderBy("rank").collect()
    assert [(r["id_type"], r["id_number"]) for r in out] == [(None, "9"), ("CC", None), ("CC", "2")]
    assert [r["rank"] for r in out] == [1, 2, 3]


def test_top_activities_tie_by_code(spark):
    rows = [claim("a", 2020, "CC", "1", "5.00", code="B2"), claim("b", 2020, "CC", "1", "5.00", code="A9"),
            claim("c", 2020, "CC", "1", None, code="C1")]
    out = metrics.top_activities_by_spend(spark.createDataFrame(rows, CLAIMS_SCHEMA)).orderBy("rank").collect()
    assert [r["activity_code"] for r in out] == ["A9", "B2"]


def test_growth_after_zero_or_missing_year(spark):
    rows = [claim("a", 2018, "CC", "1", "0.00"), claim("b", 2019, "CC", "1", "8.00"),
            claim("c", 2021, "CC", "1", "4.00")]
    out = {r["report_year"]: r for r in metrics.yearly_spend_growth(spark.createDataFrame(rows, CLAIMS_SCHEMA)).collect()}
    assert out[2019]["previous_amount"] == D("0.00") and out[2019]["growth"] is None
    assert out[2020]["total_amount"] is None and out[2020]["previous_amount"] == D("8.00")
    assert out[2021]["previous_amount"] is None and out[2021]["growth"] is None
    # 2022 is listed because 2021 had eligible spend.
    assert out[2022]["total_amount"] is None and out[2022]["previous_amount"] == D("4.00")
    assert set(out) == {2019, 2020, 2021, 2022}


def test_retention_counts_null_part_people(spark):
    rows = [claim("a", 2019, "CC", None, "1.00"), claim("b", 2020, "CC", None, "1.00"),
            claim("c", 2020, "TI", "5", "1.00")]
    out = {r["report_year"]: r for r in metrics.person_year_retention(spark.createDataFrame(rows, CLAIMS_SCHEMA)).collect()}
    assert (out[2020]["people"], out[2020]["retained"]) == (2, 1)
    assert out[2020]["retention"] == 0.5
