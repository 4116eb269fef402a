"""Table lifecycle, schema checks and checked file loads."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from actuaria import reports
from actuaria.sources.catalog import drop_table, ingest_files, replace_table, truncate_table
from actuaria.sources.tables import CLAIMS_SCHEMA, SchemaMismatch, describe, read_table, require_columns


def test_lifecycle(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    replace_table(claims.where("report_year = 2018"), "lifecycle_check")
    replace_table(claims.select("claim_id", "amount").limit(3), "lifecycle_check")
    assert spark.table("lifecycle_check").columns == ["claim_id", "amount"]
    truncate_table(spark, "lifecycle_check")
    assert spark.table("lifecycle_check").count() == 0
    drop_table(spark, "lifecycle_check")
    with pytest.raises(AnalysisException):
        spark.table("lifecycle_check").count()
    with pytest.raises(AnalysisException):
        drop_table(spark, "lifecycle_check")


def test_lifecycle_report(spark, sf001):
    df = reports.table_lifecycle(spark, sf001)
    assert df.count() == 0
    assert df.columns == ["report_year", "id_type", "id_number", "insurer_code", "insurer_name", "regime",
                          "activity_code", "activity_name", "amount", "rule_code", "rule_name", "activity_desc"]


def test_schema_check(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    with pytest.raises(SchemaMismatch):
        require_columns(claims.drop("amount"), CLAIMS_SCHEMA)
    with pytest.raises(SchemaMismatch):
        require_columns(claims.withColumn("amount", F.col("amount").cast("double")), CLAIMS_SCHEMA)


def test_describe(spark, sf001):
    rows = {r["col_name"]: r["data_type"] for r in describe(read_table(spark, sf001, "claims")).collect()}
    assert rows["amount"] == "decimal(18,2)" and rows["loaded_at"] == "timestamp" and len(rows) == 17


def test_ingest_refuses_bad_file_and_reruns_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="ingest-")
    good = f"{sf001}/claims.parquet"
    # A deliberately mistyped delivery, made up for the test.
    bad = os.path.join(scratch, "bad.parquet")
    read_table(spark, sf001, "claims").withColumn("amount", F.col("amount").cast("double")).write.parquet(bad)
    target = os.path.join(scratch, "table")
    loaded, refused = ingest_files(spark, [good, bad], target)
    assert list(refused) == [bad]
    n = read_table(spark, sf001, "claims").count()
    assert loaded.count() == n
    loaded, _ = ingest_files(spark, [good, bad], target)
    assert loaded.count() == n
    assert any(d.startswith("report_year=") for d in os.listdir(target))


def test_preview_is_a_sub_bag_of_claims(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    p = reports.preview_claims(spark, sf001)
    assert p.count() == min(reports.PREVIEW_ROWS, claims.count())
    assert p.columns == claims.columns
    assert p.exceptAll(claims).count() == 0


def test_ingest_later_delivery_keeps_earlier_rows(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    scratch = tempfile.mkdtemp(prefix="ingest-")
    a, b = os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet")
    first, second = claims.randomSplit([1.0, 1.0], seed=2)
    first.write.parquet(a)
    second.write.parquet(b)
    target = os.path.join(scratch, "table")
    ingest_files(spark, [a], target)
    ingest_files(spark, [b], target)
    loaded, _ = ingest_files(spark, [a], target)  # a rerun of the first delivery
    assert loaded.count() == claims.count()
    assert loaded.exceptAll(claims).count() == 0 and claims.exceptAll(loaded).count() == 0
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in CLAIMS_SCHEMA]


def test_large_year_of_one_delivery_is_sorted_in_parts(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-")
    delivery, target = os.path.join(scratch, "one.parquet"), os.path.join(scratch, "table")
    rows = spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias("claim_id"), F.lit(2020).alias("report_year"))
    rows.coalesce(1).write.parquet(delivery)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        loaded, refused = ingest_files(spark, [delivery], target, rows.schema)
    finally:
        spark.conf.set(size, before)
    assert not refused and loaded.exceptAll(rows).isEmpty() and loaded.count() == 100_000
    # Each task writes one file, after sorting all its rows.
    by_task = [r["count"] for r in loaded.groupBy(F.input_file_name()).count().collect()]
    assert max(by_task) <= 50_000


def test_remove_scratch_deletes_only_own_folders(spark):
    from actuaria.session import checkpoint_root, materialize, remove_scratch

    other = os.path.join(checkpoint_root(spark).replace("file:", ""), "not-ours")
    os.makedirs(other, exist_ok=True)
    stored = materialize(spark.range(5), "cleanup-check")
    assert stored.count() == 5
    assert remove_scratch(spark) >= 1
    assert os.path.isdir(other)
    assert remove_scratch(spark) == 0
