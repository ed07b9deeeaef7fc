"""Loads must not lose files, columns or months without an error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import YELLOW_TAXI, SourceSpec
from tidemark.jobs.backfill import backfill_job_id, completed_months
from tidemark.jobs.reconciliation import ReconciliationError, reconcile
from tidemark.jobs.silver import ingest, quarantined, silver_table
from tidemark.jobs.text_rides import fits
from tidemark.plans.audit import batch_attempts
from tidemark.sinks import ParquetTable
from tidemark.sources.raw import YELLOW_RAW_SCHEMA
from tidemark.workspace import fresh_warehouse

EVENTS = "seq long, job_id string, batch_date date, event_time timestamp_ntz, status string, details string"
AT = dt.datetime(2024, 1, 1, 5)


def test_rows_without_a_file_are_refused(spark):
    row = spark.createDataFrame([tuple(None for _ in YELLOW_RAW_SCHEMA)], YELLOW_RAW_SCHEMA)
    with pytest.raises(ValueError, match="landed_file"):
        ingest(spark, YELLOW_TAXI, row, fresh_warehouse(spark))


def test_append_keeps_added_columns(spark, scratch):
    table = ParquetTable(spark, f"{scratch}/t")
    table.append(spark.createDataFrame([(1,)], "a int"))
    table.append(spark.createDataFrame([(2, "x")], "a int, b string"))
    assert {tuple(r) for r in ParquetTable(spark, f"{scratch}/t").read().collect()} == {(1, None), (2, "x")}


def test_full_replacement_leaves_no_old_month(spark, scratch):
    month = lambda m: spark.createDataFrame([(dt.datetime(2024, m, 1),)], "at timestamp_ntz")
    table = ParquetTable(spark, f"{scratch}/t", partition_by="at")
    table.create(month(1))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.replace(month(2))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["at"].month for r in table.read().collect()] == [2]


def test_a_daily_run_on_the_first_is_no_month_load(spark):
    first = dt.date(2024, 1, 1)
    daily = spark.createDataFrame([(1, YELLOW_TAXI.job_id, first, AT, "SUCCESS", None)], EVENTS)
    monthly = spark.createDataFrame([(2, backfill_job_id(YELLOW_TAXI), first, AT, "SUCCESS", None)], EVENTS)
    assert completed_months(daily, backfill_job_id(YELLOW_TAXI)) == set()
    assert completed_months(daily.union(monthly), backfill_job_id(YELLOW_TAXI)) == {"2024-01"}


def test_batch_attempts_keep_an_unusual_status(spark):
    events = spark.createDataFrame([(1, "j", AT.date(), AT, "test_run ", None)], EVENTS)
    assert batch_attempts(events).first().final_status == "TEST_RUN"


KEYS = ["vendor_id", "pickup_time"]
TRIPS = SourceSpec(
    source_id="trips",
    source_path="bronze/trips/*.parquet",
    target_table="silver.trips",
    mappings=(("vendor_id", "V"), ("pickup_time", "P"), ("amount", "A")),
    merge_keys=tuple(KEYS),
    partition_by="pickup_time",
)
JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
# Vendor, pickup and amount of each file's rows; each file corrects an earlier one or conflicts.
FILES = {
    "a": [(1, JAN, 1.0), (2, JAN, 1.0), (3, FEB, 1.0)],
    "b": [(1, JAN, 2.0), (None, FEB, 2.0), (3, FEB, 2.0), (3, FEB, 2.5)],
    "c": [(1, JAN, None), (None, FEB, 3.0), (4, JAN, 3.0)],
}


def landed(spark, *names):
    rows = [(*row, name, dt.datetime(2024, 3, 1 + "abc".index(name))) for name in names for row in FILES[name]]
    return spark.createDataFrame(rows, "V long, P timestamp_ntz, A double, landed_file string, landed_at timestamp_ntz")


def test_conflicts_in_files_loaded_as_one_batch_are_quarantined(spark):
    warehouse = fresh_warehouse(spark)
    ingest(spark, TRIPS, landed(spark, "a", "b"), warehouse, "2024-04-01", as_one_batch=True)
    assert silver_table(spark, warehouse, TRIPS).row_count() == 2
    assert quarantined(spark, warehouse, TRIPS, "key_conflicts").count() == 5


def test_a_lost_row_fails_the_reconciliation(spark):
    warehouse, rows = fresh_warehouse(spark), landed(spark, *"abc")
    ingest(spark, TRIPS, rows.union(landed(spark, "a")), warehouse, "2024-04-01")
    found = {r.landed_file: tuple(r)[1:] for r in reconcile(spark, warehouse, TRIPS, rows.union(landed(spark, "a"))).collect()}
    assert found == {"a": (6, 3, 0, 1, 2), "b": (4, 0, 2, 2, 0), "c": (3, 0, 0, 0, 3)}
    more = landed(spark, "a").limit(1).withColumn("A", F.lit(77.0))
    with pytest.raises(ReconciliationError):
        reconcile(spark, warehouse, TRIPS, rows.union(more))


def test_values_fit_by_how_they_are_written(spark):
    cases = {
        T.LongType(): {"7": True, " -7 ": True, "": False, "2.0": False, "9223372036854775808": False, "٣": False, None: True},
        T.IntegerType(): {"+5": True, "2147483648": False},
        T.DoubleType(): {".5": True, "5.": True, "1e3": True, "NaN": False, "12.5f": False, "1,204.5": False, "$3": False, ".": False},
        T.TimestampNTZType(): {"2024-02-29 10:00:00": True, "2023-02-29 10:00:00": False, "2024-02-29T10:00:00": False, "2024-02-29": False},
        T.StringType(): {"": True},
    }
    for kind, texts in cases.items():
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fits(F.col("t"), kind).alias("fits")).collect()
        assert {r.t: r.fits for r in rows} == texts
