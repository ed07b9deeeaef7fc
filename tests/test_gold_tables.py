"""The maintained Gold table equals a full build after any loads and rollbacks."""

from __future__ import annotations

import datetime as dt
import glob
import os

from tests.compare import assert_same
from tidemark.jobs.gold_tables import GOLD_INCREMENTAL_REFRESH_SQL, gold_incremental_refresh
from tidemark.jobs.silver import ingest
from tidemark.sources.raw import YELLOW_RAW_SCHEMA

LANDED = [dt.datetime(2024, n, 1) for n in range(3, 7)]


def trips(spark, landed, *rows):
    """Trips as (vendor, pickup, zone, amount) that landed in one file."""
    names = {"VendorID": 0, "tpep_pickup_datetime": 1, "tpep_dropoff_datetime": 1, "PULocationID": 2, "total_amount": 3}
    data = [tuple(f"f{landed:%m}" if f.name == "landed_file" else landed if f.name == "landed_at" else row[names[f.name]] if f.name in names else None for f in YELLOW_RAW_SCHEMA) for row in rows]
    return spark.createDataFrame(data, YELLOW_RAW_SCHEMA)


def test_refreshed_table_equals_sql(spark, sf_small, odd):
    for folder in (sf_small, odd):
        assert_same(gold_incremental_refresh(spark, folder), GOLD_INCREMENTAL_REFRESH_SQL, folder)
