"""Gold tables that follow Silver without being rebuilt.

A refresh asks Silver's change list which months loads and rollbacks have touched since the
last one, computes those months again from Silver's month partitions and replaces them. The
other months are neither read nor written. A month is always computed whole, so the result is
what a full build gives, down to rows that lose their last trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import TAXI_ZONES, YELLOW_TAXI
from tidemark.functions import ntz_literal
from tidemark.jobs.history import _yellow_state_sql
from tidemark.jobs.silver import changes_table, silver_table
from tidemark.jobs.trips import landed_rows, load_source
from tidemark.plans import gold
from tidemark.sinks import ParquetTable
from tidemark.workspace import Warehouse, fresh_warehouse

ZONE_METRICS = "gold.zone_metrics"
# A table is partitioned by the month of a timestamp, so the month's first day goes with it.
_MONTH_START = T.StructType([T.StructField("starts", T.TimestampNTZType())])


def _last_change(spark: SparkSession, warehouse: Warehouse, spec) -> int:
    changes = changes_table(spark, warehouse, spec)
    return (changes.read().agg(F.max("change_id")).first()[0] or 0) if changes.exists() else 0


def refresh_zone_metrics(spark: SparkSession, warehouse: Warehouse) -> list[str | None]:
    """Bring the Gold table of trips, durations and fares per month and pickup zone up to date.

    Returns the months it computed again: all of them the first time and whenever the zone
    table has changed, none when nothing has. A refresh that fails is repeated by the next.
    """
    table = ParquetTable(spark, warehouse.table(ZONE_METRICS), partition_by="starts", hidden=_MONTH_START)
    marks = ParquetTable(spark, f"{warehouse.root}/_refreshes/{ZONE_METRICS.replace('.', '/')}")
    trips_at, zones_at = (_last_change(spark, warehouse, s) for s in (YELLOW_TAXI, TAXI_ZONES))
    done = marks.read().agg(F.max(F.struct("trips_at", "zones_at"))).first()[0] if marks.exists() else None
    since = done.trips_at if done and done.zones_at == zones_at else 0
    changes = changes_table(spark, warehouse, YELLOW_TAXI).read().where((F.col("change_id") > since) & (F.col("change_id") <= trips_at))
    # One value per month.
    months = [row.month for row in changes.select("month").distinct().collect()]
    if not months:
        return []
    trips = silver_table(spark, warehouse, YELLOW_TAXI).read(months=months)
    rows = gold.zone_month_metrics(gold.star_join(trips, silver_table(spark, warehouse, TAXI_ZONES).read()))
    rows = rows.withColumn("starts", F.to_timestamp_ntz(F.concat("month", F.lit("-01")), F.lit("yyyy-MM-dd")))
    if not table.exists():
        table.create(rows)
    else:
        staging = warehouse.staging(ZONE_METRICS)
        rows.write.parquet(f"{staging}/rows")
        rows = spark.read.parquet(f"{staging}/rows")
        filled = {row.month for row in rows.select("month").distinct().collect()}
        if filled.issuperset(months):
            table.overwrite_months(rows, f"{staging}/months")
        else:
            # A rollback may leave a month without trips; only a full replacement removes it.
            others = table.read(with_hidden=True).where(~F.coalesce(F.col("month").isin([m for m in months if m]), F.lit(None in months)))
            table.replace(others.unionByName(rows), f"{staging}/months")
    marks.append(spark.createDataFrame([(trips_at, zones_at)], "trips_at long, zones_at long"))
    return months


def zone_metrics(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return ParquetTable(spark, warehouse.table(ZONE_METRICS)).read()


def gold_incremental_refresh(spark: SparkSession, raw_root: str, first_until: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Trips, durations and fares per month and pickup zone, built from the files that landed
    before ``first_until`` and refreshed after the later ones have loaded."""
    warehouse = fresh_warehouse(spark)
    load_source(spark, raw_root, TAXI_ZONES, warehouse=warehouse)
    rows = landed_rows(spark, raw_root, YELLOW_TAXI)
    for part in (rows.where(F.col("landed_at") < ntz_literal(first_until)), rows):
        load_source(spark, raw_root, YELLOW_TAXI, warehouse=warehouse, bronze=part)
        refresh_zone_metrics(spark, warehouse)
    return zone_metrics(spark, warehouse)


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH z AS (
  SELECT CAST(trim(LocationID) AS INTEGER) AS id, Borough AS borough, Zone AS zone FROM zone_lookup)
SELECT strftime(t.pickup_time, '%Y-%m') AS month, t.pickup_location_id, z.borough, z.zone, count(*) AS trips,
       avg(date_sub('second', t.pickup_time, t.dropoff_time)) AS avg_duration_s, avg(t.total_amount) AS avg_fare
FROM ({_yellow_state_sql('true')}) t LEFT JOIN z ON z.id = t.pickup_location_id
GROUP BY ALL
"""
