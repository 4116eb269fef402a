"""Samplers: exact sizes, null keys, filtering before the pick, repeatable
draws, and agreement of the window and bucket methods."""

import datetime
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from actuaria.operators.quality import distinct_person_count, repeated_persons
from actuaria.operators.sampling import lowest_n, sample_full_history, sample_one_record, sample_roster
from actuaria.sources.tables import CLAIMS_SCHEMA
from actuaria.study import Study

D = decimal.Decimal


# Made-up claims for the test; not real people or services.
def claim(cid, year=2018, id_type="CC", number="1", insurer="EPS002", regime="C", record_type=2, amount="10.00",
          rule="NT1"):
    return (cid, year, datetime.date(year, 3, 1), id_type, number, insurer, "Insurer", regime, record_type, "A1",
            "Name", "Desc", "PROCEDIMIENTO", rule, "Rule", None if amount is None else D(amount),
            datetime.datetime(year, 4, 1))


def frame(spark, rows):
    return spark.createDataFrame(rows, CLAIMS_SCHEMA)


def test_exact_sizes(spark):
    rows = [claim(f"c{i}", number=str(i)) for i in range(5)]
    df = frame(spark, rows)
    for n, want in ((0, 0), (3, 3), (9, 5)):
        for method in ("window", "bucket"):
            assert sample_one_record(df, Study(n=n), method=method).count() == want
            assert sample_roster(df, n, "42", method=method).count() == want


def test_shared_number_is_two_people(spark):
    df = frame(spark, [claim("a", id_type="CC", number="1"), claim("b", id_type="TI", number="1")])
    assert sample_one_record(df, Study(n=10)).count() == 2
    assert distinct_person_count(df).collect()[0]["person_count"] == 2


def test_null_person_key(spark):
    rows = [claim(f"n{i}", number=None) for i in range(3)]
    df = frame(spark, rows)
    assert sample_one_record(df, Study(n=10)).count() == 1
    assert sample_roster(df, 10, "42").count() == 1
    # A roster person with a null part matches no claim.
    assert sample_full_history(df, 10, "42", [2018]).count() == 0


def test_repeated_service_kept_or_collapsed(spark):
    from actuaria.operators.sampling import sample_distinct_history

    df = frame(spark, [claim("r"), claim("r")])
    assert sample_full_history(df, 10, "42", [2018]).count() == 2
    assert sample_distinct_history(df, 10, "42", [2018]).count() == 1


def test_filter_before_pick(spark):
    df = frame(spark, [claim("ok", amount="5.00"), claim("bad", regime="S", amount="7.00")])
    got = sample_one_record(df, Study(n=10)).collect()
    assert len(got) == 1 and got[0]["amount"] == D("5.00")


def test_null_cohort_values_fail(spark):
    df = frame(spark, [claim("x", insurer=None), claim("y", regime=None), claim("z", regime="c")])
    assert sample_one_record(df, Study(n=10)).count() == 0


def test_no_person_twice(spark, sf001):
    from actuaria.sources.tables import read_table

    claims = read_table(spark, sf001, "claims")
    s = sample_one_record(claims, Study(n=150), method="bucket")
    assert repeated_persons(s).count() == 0
    counts = {r["report_year"]: r["count"] for r in s.groupBy("report_year").count().collect()}
    assert set(counts) == {2018, 2019, 2020, 2021, 2022}
    assert all(v == 150 for v in counts.values())


def test_draw_ignores_partitioning(spark, sf001):
    from actuaria.sources.tables import read_table

    claims = read_table(spark, sf001, "claims")
    a = sample_one_record(claims, Study(n=50)).collect()
    b = sample_one_record(claims.repartition(13), Study(n=50)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(0, 3), st.text("ab", min_size=0, max_size=3)), min_size=0, max_size=60),
    n=st.integers(0, 20),
)
def test_window_and_bucket_agree(spark, keys, n):
    df = spark.createDataFrame(keys, "g int, k string").withColumn("p", F.md5("k"))
    a = lowest_n(df, ["g"], "p", n, ties=["k"], method="window").collect()
    b = lowest_n(df, ["g"], "p", n, ties=["k"], method="bucket", bucket_digits=1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per_group = {}
    for g, _ in keys:
        per_group[g] = per_group.get(g, 0) + 1
    assert len(a) == sum(min(n, c) for c in per_group.values())


def _py_priority(seed, year, id_type, number):
    import hashlib

    def enc(v):
        return "N" if v is None else f"{len(str(v))}:{v}"

    return hashlib.md5("/".join([seed, "person", enc(year), enc(id_type), enc(number)]).encode()).hexdigest()


def test_priority_matches_independent_md5(spark):
    from actuaria.operators.sampling import person_priority

    df = spark.createDataFrame([(2018, "CC", "12"), (2019, None, "7"), (2020, "TI", None)],
                               "report_year int, id_type string, id_number string")
    got = [r[0] for r in df.select(person_priority("s1", ["report_year"])).collect()]
    assert got == [_py_priority("s1", 2018, "CC", "12"), _py_priority("s1", 2019, None, "7"),
                   _py_priority("s1", 2020, "TI", None)]


def test_cutoff_person_with_null_part_keeps_rows(spark):
    from actuaria.operators.sampling import drawn_rows

    people = [("CC", None), ("CC", "1"), ("TI", "1"), ("RC", None)]
    rows = [claim(f"c{i}-{k}", id_type=t, number=num) for i, (t, num) in enumerate(people) for k in range(3)]
    df = frame(spark, rows)
    order = sorted(people, key=lambda p: _py_priority("42", 2018, *p))
    for n in range(0, 5):
        drawn = set(order[:n])
        safe = {(r["id_type"], r["id_number"]) for r in drawn_rows(df, n, "42", null_safe=True).collect()}
        plain = {(r["id_type"], r["id_number"]) for r in drawn_rows(df, n, "42").collect()}
        assert safe == drawn
        assert plain == {p for p in drawn if p[1] is not None}
        assert drawn_rows(df, n, "42", null_safe=True).count() == 3 * len(drawn)
