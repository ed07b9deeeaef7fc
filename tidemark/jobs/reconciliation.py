"""What became of every raw yellow row, file by file, checked against the tables as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import YELLOW_TAXI, SourceSpec
from tidemark.jobs.silver import load_history, quarantined, silver_table
from tidemark.jobs.trips import landed_rows, load_source
from tidemark.operators.mapping import map_columns
from tidemark.workspace import Warehouse, session_warehouse


class ReconciliationError(RuntimeError):
    """Raw rows are missing from the tables that should hold them, or held more than once."""


def _per_file(rows: DataFrame | None, name: str) -> DataFrame | None:
    return rows and rows.groupBy("landed_file").agg(F.count(F.lit(1)).alias(name))


def reconcile(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec, bronze: DataFrame) -> DataFrame:
    """The fates of each file's rows in ``bronze``, all of which must have been loaded.

    Of rows that are equal once mapped, all but one are ``repeated_rows``. The one left is in
    quarantine, superseded by a later file, or current. The last two are counted in the load
    history and in the Silver table, whose rows know their file, and must account for every row
    of the file itself: otherwise this raises ReconciliationError.
    """
    mapped = map_columns(bronze, spec.mappings, keep=["landed_file", "landed_at"])
    # Copies are reduced before they are shuffled, whatever file holds them.
    copies = mapped.groupBy(*mapped.columns).agg(F.count(F.lit(1)).alias("copies"))
    found = copies.groupBy("landed_file").agg(F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    tables = {
        "loaded_rows": load_history(spark, warehouse, spec),
        "quarantined_rows": quarantined(spark, warehouse, spec, "key_conflicts"),
        "current_rows": silver_table(spark, warehouse, spec).read(with_hidden=True),
    }
    for name, rows in tables.items():
        # A file that only a table knows has no raw rows, which is a fault as well.
        found = found.join(_per_file(rows, name), "landed_file", "full_outer") if rows is not None else found.withColumn(name, F.lit(0).cast("long"))
    # One row per file.
    counts = ("raw_rows", "distinct_rows", *tables)
    found = found.select("landed_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    lost = found.where("distinct_rows <> loaded_rows + quarantined_rows OR current_rows > loaded_rows").limit(5).collect()
    if lost:
        raise ReconciliationError(f"rows are unaccounted for, such as in {[row.asDict() for row in lost]}")
    return found.select(
        "landed_file",
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "quarantined_rows",
        (F.col("loaded_rows") - F.col("current_rows")).alias("superseded_rows"),
        "current_rows",
    )


def yellow_load_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load every yellow file, then account for all their rows."""
    warehouse = session_warehouse(spark, raw_root)
    load_source(spark, raw_root, YELLOW_TAXI, warehouse=warehouse)
    return reconcile(spark, warehouse, YELLOW_TAXI, landed_rows(spark, raw_root, YELLOW_TAXI))


YELLOW_LOAD_RECONCILIATION_SQL = """
WITH mapped AS (
  SELECT landed_file, landed_at, VendorID, tpep_pickup_datetime, count(*) AS copies
  FROM yellow_rides
  GROUP BY landed_file, landed_at, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, total_amount, PULocationID),
counted AS (SELECT *, count(*) OVER (PARTITION BY landed_file, landed_at, VendorID, tpep_pickup_datetime) > 1 AS conflict FROM mapped),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conflict, VendorID, tpep_pickup_datetime ORDER BY landed_at DESC, landed_file DESC) AS age
  FROM counted)
SELECT landed_file, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (conflict) AS quarantined_rows, count(*) FILTER (NOT conflict AND age > 1) AS superseded_rows,
       count(*) FILTER (NOT conflict AND age = 1) AS current_rows
FROM ranked GROUP BY landed_file
"""
