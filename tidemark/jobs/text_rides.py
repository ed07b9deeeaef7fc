"""For-hire records that arrive as text: typed by how their values are written.

A cast accepts more than a declared type should, such as '12.5f' for a number. Here a value
fits only if it is written as its type is; lines with values that do not fit go to a side table
that names the columns, and the others load into Silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import HVFHV_TAXI
from tidemark.jobs.history import HIRE_TYPES
from tidemark.jobs.silver import ingest
from tidemark.operators.mapping import map_columns
from tidemark.sinks import ParquetTable
from tidemark.sources.raw import raw_path
from tidemark.workspace import Warehouse, fresh_warehouse

# How values of a type are written; text of any form is a string.
WRITTEN = {
    T.TimestampNTZType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    T.LongType(): r"^[+-]?[0-9]+$",
    T.IntegerType(): r"^[+-]?[0-9]+$",
    T.DoubleType(): r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
}


def fits(value: Column, kind: T.DataType) -> Column:
    """Whether text, without outer blanks, is written as ``kind`` and within its range; NULL is."""
    if isinstance(kind, T.StringType):
        return F.lit(True)
    text = F.trim(value)
    return value.isNull() | (text.rlike(WRITTEN[kind]) & text.try_cast(kind).isNotNull())


def misfits_table(spark: SparkSession, warehouse: Warehouse) -> ParquetTable:
    return ParquetTable(spark, warehouse.quarantine(HVFHV_TAXI.target_table) + "/misfit_lines")


def load_text_rides(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, processing_date: str | None = None) -> None:
    """Load ``lines`` (line_id, landing columns and raw columns, all text) whose values all fit.

    The others are written to the side table once each, as they are, with ``misfits``, the
    columns whose values do not fit. No value fails the load.
    """
    mapped = map_columns(lines, HVFHV_TAXI.mappings, keep=["line_id", "landed_file", "landed_at"])
    wrong = F.filter(F.array(*[F.when(~fits(F.col(c), kind), c) for c, kind in HIRE_TYPES.items()]), lambda c: c.isNotNull())
    checked = mapped.withColumn("misfits", wrong)
    side = misfits_table(spark, warehouse)
    bad = checked.where(F.size("misfits") > 0).select("line_id", "landed_file", *HIRE_TYPES, "misfits")
    side.append(side.missing(bad, ["line_id"]))
    good = checked.where(F.size("misfits") == 0)
    typed = good.select(*[F.trim(t).cast(HIRE_TYPES[t]).alias(s) if not isinstance(HIRE_TYPES[t], T.StringType) else F.col(t).alias(s) for t, s in HVFHV_TAXI.mappings], "landed_file", "landed_at")
    ingest(spark, HVFHV_TAXI, typed, warehouse, processing_date)


def hire_quarantine_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the text exports; the lines that do not fit, as the side table holds them."""
    warehouse = fresh_warehouse(spark)
    load_text_rides(spark, spark.read.parquet(raw_path(raw_root, "hire_text_rides")), warehouse)
    return misfits_table(spark, warehouse).read()


HIRE_QUARANTINE_REPORT_SQL = r"""
WITH mapped AS (
  SELECT line_id, landed_file, hvfhs_license_num AS vendor_id, pickup_datetime AS pickup_time, dropoff_datetime AS dropoff_time,
         passenger_count, trip_miles AS trip_distance, base_passenger_fare AS total_amount, PULocationID AS pickup_location_id
  FROM hire_text_rides),
checked AS (
  SELECT *, list_filter([
    CASE WHEN pickup_time IS NOT NULL AND NOT coalesce(regexp_full_match(trim(pickup_time), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_cast(trim(pickup_time) AS TIMESTAMP) IS NOT NULL, false) THEN 'pickup_time' END,
    CASE WHEN dropoff_time IS NOT NULL AND NOT coalesce(regexp_full_match(trim(dropoff_time), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_cast(trim(dropoff_time) AS TIMESTAMP) IS NOT NULL, false) THEN 'dropoff_time' END,
    CASE WHEN passenger_count IS NOT NULL AND NOT (regexp_full_match(trim(passenger_count), '[+-]?[0-9]+') AND try_cast(trim(passenger_count) AS BIGINT) IS NOT NULL) THEN 'passenger_count' END,
    CASE WHEN NOT regexp_full_match(trim(trip_distance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'trip_distance' END,
    CASE WHEN NOT regexp_full_match(trim(total_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'total_amount' END,
    CASE WHEN pickup_location_id IS NOT NULL AND NOT (regexp_full_match(trim(pickup_location_id), '[+-]?[0-9]+') AND try_cast(trim(pickup_location_id) AS INTEGER) IS NOT NULL) THEN 'pickup_location_id' END
  ], lambda x: x IS NOT NULL) AS misfits FROM mapped)
SELECT * FROM checked WHERE len(misfits) > 0
"""
