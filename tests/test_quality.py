"""Hand-made edge cases for the audits."""

import datetime
import decimal

from actuaria.operators import quality
from actuaria.sources.tables import CLAIMS_SCHEMA

D = decimal.Decimal


# Made-up claims for the test; not real people or services.
def claim(cid, id_type="CC", number="1", amount="10.00", code="A1", name="Name", rule="NT1", year=2019,
          insurer="EPS002", insurer_name="Ins"):
    return (cid, year, datetime.date(year, 2, 1), id_type, number, insurer, insurer_name, "C", 2, code, name,
            "Desc", "PROCEDIMIENTO", rule, "Rule", None if amount is None else D(amount),
            datetime.datetime(year, 3, 1))


def frame(spark, rows):
    return spark.createDataFrame(rows, CLAIMS_SCHEMA)


def test_duplicate_rows_extra_amount(spark):
    df = frame(spark, [claim("x", amount="7.00")] * 3 + [claim("y", amount=None)] * 2 + [claim("z")])
    out = {r["claim_id"]: r for r in quality.duplicate_claim_rows(df).collect()}
    assert set(out) == {"x", "y"}
    assert out["x"]["copies"] == 3 and out["x"]["extra_amount"] == D("14.00")
    assert out["y"]["extra_amount"] is None


def test_catalog_prevailing_label_ties_to_smallest(spark):
    rows = [claim("a", name="b-name"), claim("b", name="a-name"), claim("c", name=None), claim("d", name=None)]
    out = quality.activity_catalog(frame(spark, rows)).collect()
    assert len(out) == 1 and out[0]["activity_name"] == "a-name" and out[0]["services"] == 4


def test_document_types_compare_exactly(spark):
    rows = [claim("a", id_type="CC", number="5"), claim("b", id_type="cc", number="5"),
            claim("c", id_type="CC ", number="5"), claim("d", id_type="TI", number="6")]
    out = quality.shared_id_numbers(frame(spark, rows)).collect()
    assert len(out) == 1 and out[0]["id_types"] == ["CC", "CC ", "cc"] and out[0]["row_count"] == 3


def test_name_variants_and_several_insurers(spark):
    rows = [claim("a", insurer_name="Ins"), claim("b", insurer_name="Ins "), claim("c", insurer="EPS005"),
            claim("d", insurer=None)]
    variants = quality.insurer_name_variants(frame(spark, rows)).collect()
    assert [(r["insurer_code"], r["names"]) for r in variants] == [("EPS002", ["Ins", "Ins "])]
    several = quality.persons_with_several_insurers(frame(spark, rows)).collect()
    assert [r["insurer_codes"] for r in several] == [["EPS002", "EPS005"]]


def test_profile_counts(spark):
    rows = [claim("a", amount=None), claim("b", amount="1.00"), claim("b", amount="1.00")]
    out = {r["column_name"]: r for r in quality.claims_profile(frame(spark, rows)).collect()}
    assert (out["amount"]["row_count"], out["amount"]["null_count"], out["amount"]["distinct_count"]) == (3, 1, 1)
    assert out["claim_id"]["distinct_count"] == 2 and len(out) == 17


def test_profile_of_an_empty_table_has_every_column(spark):
    empty = spark.createDataFrame([], "a string, b int")
    rows = sorted(tuple(r) for r in quality.claims_profile(empty).collect())
    assert rows == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_repeated_persons_finds_people_with_two_rows_in_a_year(spark):
    rows = [(2020, "CC", "1"), (2020, "CC", "1"), (2021, "CC", "1"), (2020, "TI", "1"), (2020, "CC", None), (2020, "CC", None)]
    sample = spark.createDataFrame(rows, "report_year int, id_type string, id_number string")
    found = {tuple(r) for r in quality.repeated_persons(sample).collect()}
    assert found == {(2020, "CC", "1", 2), (2020, "CC", None, 2)}
