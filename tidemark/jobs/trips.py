"""Trip loads and Gold trip reports over a folder of raw tables.

Each function takes the session and ``raw_root``, a folder of landed raw tables
(``yellow_rides``, ``hire_rides``, ``zone_lookup`` …, one Parquet table each), and returns
a DataFrame. Silver tables are kept in the session's warehouse and loaded
incrementally, so reports after the first one only read them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import HVFHV_TAXI, TAXI_ZONES, YELLOW_TAXI, SourceSpec
from tidemark.jobs.silver import ROW_POSITION, LoadResult, ingest, loads_table
from tidemark.operators.quality import YELLOW_SUITE, enforce, validate
from tidemark.functions import ntz_literal, utc_wall_time
from tidemark.plans import gold
from tidemark.sources.raw import HIRE_RAW_SCHEMA, YELLOW_RAW_SCHEMA, ZONE_CSV_SCHEMA, read_raw, scan_files, widest_schema
from tidemark.sources.text import parse_records, whole_files
from tidemark.workspace import Warehouse, session_warehouse

# The landed table holding each source's Bronze rows, and its declared schema.
LANDED_TABLES = {
    "yellow_taxi": ("yellow_rides", YELLOW_RAW_SCHEMA),
    "hvfhv_taxi": ("hire_rides", HIRE_RAW_SCHEMA),
    "taxi_zones": ("zone_lookup", ZONE_CSV_SCHEMA),
}


def landed_rows(spark: SparkSession, raw_root: str, spec: SourceSpec) -> DataFrame:
    """A source's Bronze rows with ``landed_file`` and ``landed_at``.

    A static file landed without those columns counts as one file, its catalog path, which
    landed when it was last written, so a corrected file is loaded again.
    """
    name, schema = LANDED_TABLES[spec.source_id]
    df = read_raw(spark, raw_root, name, schema)
    if "landed_file" not in df.columns:
        df = df.withColumn("landed_file", F.lit(spec.source_path)).withColumn("landed_at", utc_wall_time(F.col("_metadata.file_modification_time")))
    return df


def _read_bronze(spark: SparkSession, spec: SourceSpec, paths: str | list[str]) -> DataFrame:
    """Bronze files read with the reader that the catalog's ``format`` names, with each row's file.

    Sources without a declared schema take theirs from the catalog row and the files: text
    stays text, and Parquet columns are read at their widest type.
    """
    if spec.source_id in LANDED_TABLES:
        _, schema = LANDED_TABLES[spec.source_id]
        schema = T.StructType([f for f in schema.fields if f.name not in ("landed_file", "landed_at")])
        return scan_files(spark, paths, schema, file_format=spec.format, with_landing=True)
    if spec.format == "parquet":
        return scan_files(spark, paths, widest_schema(spark, [paths] if isinstance(paths, str) else paths), with_landing=True)
    columns = F.array(*map(F.lit, spec.sources))
    records = parse_records(whole_files(spark, paths).withColumns({"source_id": F.lit(spec.source_id), "format": F.lit(spec.format), "columns": columns}))
    checked = records.withColumn("row_values", F.when(F.col("reason").isNotNull(), F.raise_error(F.concat("path", F.lit(": "), "reason"))).otherwise(F.col("row_values")))
    return checked.select(*[F.col("row_values")[i].alias(c) for i, c in enumerate(spec.sources)], F.col("path").alias("landed_file"), "landed_at", F.col("position").alias(ROW_POSITION))


def bronze_rows(spark: SparkSession, bronze_root: str, spec: SourceSpec) -> DataFrame:
    """All of a source's landed Bronze files, with the file name and landing time of each row."""
    return _read_bronze(spark, spec, f"{bronze_root.rstrip('/')}/{spec.source_path}")


def _pending_listing(spark: SparkSession, bronze_root: str, spec: SourceSpec, warehouse: Warehouse) -> list:
    """Path and ``modified_at`` of the source's Bronze files not loaded since they were written."""
    try:
        files = spark.read.format("binaryFile").load(f"{bronze_root.rstrip('/')}/{spec.source_path}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing has landed yet
    listed = files.select("path", F.col("_metadata.file_path").alias("landed_file"), utc_wall_time(F.col("modificationTime")).alias("modified_at"))
    loads = loads_table(spark, warehouse, spec)
    if loads.exists():
        done = loads.read().select("landed_file", "landed_at")
        cond = (listed["landed_file"] == done["landed_file"]) & (listed["modified_at"] <= done["landed_at"])
        listed = listed.join(done, cond, "left_anti")
    return listed.collect()


def pending_files(spark: SparkSession, bronze_root: str, spec: SourceSpec, warehouse: Warehouse) -> list[str]:
    """Paths of the source's Bronze files not yet loaded, from file metadata only (no rows read)."""
    return [r["path"] for r in _pending_listing(spark, bronze_root, spec, warehouse)]


def load_new_files(
    spark: SparkSession,
    bronze_root: str,
    spec: SourceSpec,
    warehouse: Warehouse,
    processing_date: str | None = None,
    landed_together: bool = False,
) -> LoadResult | None:
    """Load only the Bronze files that landed since the last load; None when there are none.

    The pending files are found from the storage listing, so a run reads the new files
    and never rescans the ones already loaded. Files copied in parallel finish in any order:
    ``landed_together`` gives all of them the last one's landing time, so they apply in the
    order of their paths, month by month.
    """
    pending = _pending_listing(spark, bronze_root, spec, warehouse)
    if not pending:
        return None
    paths = [r["path"] for r in pending]
    rows = _read_bronze(spark, spec, paths)
    if landed_together:
        rows = rows.withColumn("landed_at", ntz_literal(max(r["modified_at"] for r in pending)))
    return ingest(spark, spec, rows, warehouse, processing_date, last_row_wins=spec.last_row_wins)


def load_source(
    spark: SparkSession,
    raw_root: str,
    spec: SourceSpec,
    warehouse: Warehouse | None = None,
    processing_date: str | None = None,
    bronze: DataFrame | None = None,
    **options,
) -> LoadResult:
    """Load a source's pending Bronze batches into its Silver table."""
    wh = warehouse or session_warehouse(spark, raw_root)
    rows = bronze if bronze is not None else landed_rows(spark, raw_root, spec)
    return ingest(spark, spec, rows, wh, processing_date, last_row_wins=spec.last_row_wins, **options)


def _records_spec(source_id: str, table: str, schema: T.StructType, pickup: str) -> SourceSpec:
    cols = [f.name for f in schema.fields if f.name not in gold.LANDING_COLUMNS]
    return SourceSpec(
        source_id=f"{source_id}_records",
        source_path="",
        target_table=table,
        mappings=tuple((c, c) for c in cols),
        partition_by=pickup,
    )


# Distinct raw records (every column but the landing ones), loaded once and kept
# incrementally, so reports over raw records do not each shuffle the whole raw table.
YELLOW_RECORDS = _records_spec("yellow_taxi", "silver.yellow_records", YELLOW_RAW_SCHEMA, "tpep_pickup_datetime")
HIRE_RECORDS = _records_spec("hvfhv_taxi", "silver.for_hire_records", HIRE_RAW_SCHEMA, "pickup_datetime")


def records_table(spark: SparkSession, raw_root: str, spec: SourceSpec, raw_name: str, schema: T.StructType) -> DataFrame:
    """The distinct raw records of a trip table, from its incrementally loaded records table."""
    rows = read_raw(spark, raw_root, raw_name, schema)
    result = ingest(spark, spec, rows, session_warehouse(spark, raw_root))
    return result.table.read().drop("ingested_at")


def yellow_records(spark: SparkSession, raw_root: str) -> DataFrame:
    return records_table(spark, raw_root, YELLOW_RECORDS, "yellow_rides", YELLOW_RAW_SCHEMA)


def hire_records(spark: SparkSession, raw_root: str) -> DataFrame:
    return records_table(spark, raw_root, HIRE_RECORDS, "hire_rides", HIRE_RAW_SCHEMA)


def yellow_silver_ingest(spark: SparkSession, raw_root: str, processing_date: str | None = None) -> DataFrame:
    """Load every yellow Bronze file into the month-partitioned Silver trip table."""
    return load_source(spark, raw_root, YELLOW_TAXI, processing_date=processing_date).table.read()


def hire_silver_ingest(spark: SparkSession, raw_root: str, processing_date: str | None = None) -> DataFrame:
    """Load every for-hire Bronze file, inserting distinct mapped rows not yet present."""
    return load_source(spark, raw_root, HVFHV_TAXI, processing_date=processing_date).table.read()


def zones_silver_ingest(spark: SparkSession, raw_root: str, processing_date: str | None = None) -> DataFrame:
    """Load the zone lookup into the Silver zone dimension keyed by location id."""
    return load_source(spark, raw_root, TAXI_ZONES, processing_date=processing_date).table.read()


def trip_metrics_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    """Trips per pickup month with mean duration and mean fare: Bronze to Silver to Gold."""
    return gold.trip_metrics(yellow_silver_ingest(spark, raw_root))


def trip_metrics_by_service(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.trip_metrics_by_service(yellow_silver_ingest(spark, raw_root), hire_silver_ingest(spark, raw_root))


def trip_star_fact(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.star_join(yellow_silver_ingest(spark, raw_root), zones_silver_ingest(spark, raw_root))


def zone_totals(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.zone_totals(trip_star_fact(spark, raw_root))


def hourly_demand_by_borough(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.hourly_demand_by_borough(trip_star_fact(spark, raw_root))


def top_zones_by_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.top_zones_by_revenue(trip_star_fact(spark, raw_root))


def revenue_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.revenue_rollup(trip_star_fact(spark, raw_root))


def fare_percentiles_approx(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.amount_percentiles(yellow_silver_ingest(spark, raw_root))


def congestion_fee_by_zone(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.congestion_fee_by_zone(yellow_records(spark, raw_root))


def hire_license_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.hire_license_monthly(hire_silver_ingest(spark, raw_root))


def daily_trips_by_vendor(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.daily_trips_by_vendor(yellow_silver_ingest(spark, raw_root))


def payment_mix_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.payment_mix_monthly(yellow_records(spark, raw_root))


def tip_rate_by_zone(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.tip_rate_by_zone(yellow_records(spark, raw_root))


def hire_driver_pay_ratio(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.hire_driver_pay_ratio(hire_records(spark, raw_root))


def hire_wait_percentiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.hire_wait_percentiles(hire_records(spark, raw_root))


def yellow_anomaly_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.anomaly_profile(yellow_silver_ingest(spark, raw_root), zones_silver_ingest(spark, raw_root))


def zone_unmatched_ids(spark: SparkSession, raw_root: str) -> DataFrame:
    zones = zones_silver_ingest(spark, raw_root)
    y = gold.unmatched_zone_ids(yellow_silver_ingest(spark, raw_root), zones, "yellow")
    h = gold.unmatched_zone_ids(hire_silver_ingest(spark, raw_root), zones, "for_hire")
    return y.unionByName(h)


def late_arrival_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    y = gold.late_arrivals(read_raw(spark, raw_root, "yellow_rides", YELLOW_RAW_SCHEMA), "yellow", "tpep_pickup_datetime")
    h = gold.late_arrivals(read_raw(spark, raw_root, "hire_rides", HIRE_RAW_SCHEMA), "for_hire", "pickup_datetime")
    return y.unionByName(h)


def silver_partition_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold.partition_counts(yellow_silver_ingest(spark, raw_root))


def yellow_quality_gate(spark: SparkSession, raw_root: str) -> DataFrame:
    """The yellow Silver suite's report: key columns present, rows present, vendor id type."""
    return validate(yellow_silver_ingest(spark, raw_root), YELLOW_SUITE)


def gate_yellow_silver(spark: SparkSession, raw_root: str) -> list[dict]:
    """Run the yellow suite before Gold; raises ``QualityGateError`` with the report when it fails."""
    return enforce(yellow_quality_gate(spark, raw_root))


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.
# ingested_at is the load date, today's date in UTC when no processing date is given.

YELLOW_SILVER_INGEST_SQL = """
WITH mapped AS (
  SELECT DISTINCT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time,
         tpep_dropoff_datetime AS dropoff_time, passenger_count, trip_distance, total_amount,
         PULocationID AS pickup_location_id, landed_file, landed_at
  FROM yellow_rides),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY landed_at, landed_file, vendor_id, pickup_time) AS n FROM mapped),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_time ORDER BY landed_at DESC, landed_file DESC) AS rn
  FROM counted WHERE n = 1)
SELECT vendor_id, pickup_time, dropoff_time, passenger_count, trip_distance, total_amount, pickup_location_id,
       CAST(current_date AS VARCHAR) AS ingested_at
FROM ranked WHERE rn = 1
"""

HIRE_SILVER_INGEST_SQL = """
SELECT DISTINCT hvfhs_license_num AS vendor_id, pickup_datetime AS pickup_time, dropoff_datetime AS dropoff_time,
       passenger_count, trip_miles AS trip_distance, base_passenger_fare AS total_amount,
       PULocationID AS pickup_location_id, CAST(current_date AS VARCHAR) AS ingested_at
FROM hire_rides
"""

ZONES_SILVER_INGEST_SQL = """
WITH z AS (
  SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
         row_number() OVER () AS pos
  FROM zone_lookup),
r AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY pos DESC) AS rn FROM z WHERE location_id IS NOT NULL)
SELECT location_id, borough, zone, CAST(current_date AS VARCHAR) AS ingested_at FROM r WHERE rn = 1
"""

TRIP_METRICS_MONTHLY_SQL = f"""
SELECT strftime(pickup_time, '%Y-%m') AS month, count(*) AS trip_count,
       avg(date_sub('second', pickup_time, dropoff_time)) AS avg_duration_s,
       sum(total_amount) / count(*) AS avg_fare
FROM ({YELLOW_SILVER_INGEST_SQL}) GROUP BY 1
"""

TRIP_METRICS_BY_SERVICE_SQL = f"""
SELECT 'yellow' AS service, strftime(pickup_time, '%Y-%m') AS month, count(*) AS trip_count,
       avg(date_sub('second', pickup_time, dropoff_time)) AS avg_duration_s, sum(total_amount) / count(*) AS avg_amount
FROM ({YELLOW_SILVER_INGEST_SQL}) GROUP BY 2
UNION ALL
SELECT 'for_hire', strftime(pickup_time, '%Y-%m'), count(*),
       avg(date_sub('second', pickup_time, dropoff_time)), sum(total_amount) / count(*)
FROM ({HIRE_SILVER_INGEST_SQL}) GROUP BY 2
"""

TRIP_STAR_FACT_SQL = f"""
SELECT t.*, z.borough, z.zone
FROM ({YELLOW_SILVER_INGEST_SQL}) t LEFT JOIN ({ZONES_SILVER_INGEST_SQL}) z ON t.pickup_location_id = z.location_id
"""

ZONE_TOTALS_SQL = f"""
SELECT borough, zone, count(*) AS trips, sum(total_amount) AS total_amount_sum FROM ({TRIP_STAR_FACT_SQL}) GROUP BY 1, 2
"""

HOURLY_DEMAND_BY_BOROUGH_SQL = f"""
SELECT borough, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips, sum(total_amount) / count(*) AS avg_amount
FROM ({TRIP_STAR_FACT_SQL}) GROUP BY 1, 2
"""

TOP_ZONES_BY_REVENUE_SQL = f"""
WITH per AS (
  SELECT strftime(pickup_time, '%Y-%m') AS month, pickup_location_id, max(zone) AS zone, sum(total_amount) AS revenue
  FROM ({TRIP_STAR_FACT_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, pickup_location_id ASC NULLS LAST) AS INTEGER) AS rank FROM per)
SELECT month, rank, pickup_location_id, zone, revenue FROM r WHERE rank <= 10
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CAST(grouping(borough) + grouping(month) AS INTEGER) AS level, borough, month, count(*) AS trips, sum(total_amount) AS revenue
FROM (SELECT *, strftime(pickup_time, '%Y-%m') AS month FROM ({TRIP_STAR_FACT_SQL}))
GROUP BY GROUPING SETS ((borough, month), (borough), ())
"""

CONGESTION_FEE_BY_ZONE_SQL = """
SELECT PULocationID AS pickup_location_id, strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS records,
       sum(congestion_surcharge) AS congestion_sum, sum(cbd_congestion_fee) AS cbd_sum
FROM (SELECT DISTINCT * EXCLUDE (landed_file, landed_at) FROM yellow_rides) GROUP BY 1, 2
"""

HIRE_LICENSE_MONTHLY_SQL = f"""
WITH per AS (
  SELECT vendor_id, strftime(pickup_time, '%Y-%m') AS month, count(*) AS trips,
         avg(trip_distance) AS avg_miles, avg(total_amount) AS avg_base_fare
  FROM ({HIRE_SILVER_INGEST_SQL}) GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER (PARTITION BY month) AS share FROM per
"""

DAILY_TRIPS_BY_VENDOR_SQL = f"""
SELECT vendor_id, CAST(pickup_time AS DATE) AS day, count(*) AS trips, sum(total_amount) AS amount_sum
FROM ({YELLOW_SILVER_INGEST_SQL}) GROUP BY 1, 2
"""

PAYMENT_MIX_MONTHLY_SQL = """
WITH per AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, payment_type, count(*) AS records
  FROM (SELECT DISTINCT * EXCLUDE (landed_file, landed_at) FROM yellow_rides) GROUP BY 1, 2)
SELECT *, records / sum(records) OVER (PARTITION BY month) AS share FROM per
"""

TIP_RATE_BY_ZONE_SQL = """
SELECT PULocationID AS pickup_location_id, count(*) AS records, sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM (SELECT DISTINCT * EXCLUDE (landed_file, landed_at) FROM yellow_rides)
WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1
"""

HIRE_DRIVER_PAY_RATIO_SQL = """
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS records,
       sum(base_passenger_fare) AS fare_sum, sum(driver_pay) AS pay_sum,
       CASE WHEN sum(base_passenger_fare) <> 0 THEN sum(driver_pay) / sum(base_passenger_fare) END AS pay_ratio
FROM (SELECT DISTINCT * EXCLUDE (landed_file, landed_at) FROM hire_rides) GROUP BY 1, 2
"""

YELLOW_ANOMALY_PROFILE_SQL = f"""
SELECT strftime(t.pickup_time, '%Y-%m') AS month, count(*) AS trips,
       count(*) FILTER (WHERE dropoff_time < pickup_time) AS negative_duration,
       count(*) FILTER (WHERE date_sub('second', pickup_time, dropoff_time) > 86400) AS over_day,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amount,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (WHERE z.location_id IS NULL) AS unknown_zone
FROM ({YELLOW_SILVER_INGEST_SQL}) t LEFT JOIN ({ZONES_SILVER_INGEST_SQL}) z ON t.pickup_location_id = z.location_id
GROUP BY 1
"""

ZONE_UNMATCHED_IDS_SQL = f"""
SELECT 'yellow' AS service, pickup_location_id, count(*) AS trips FROM ({YELLOW_SILVER_INGEST_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM ({ZONES_SILVER_INGEST_SQL}) z WHERE z.location_id = t.pickup_location_id) GROUP BY 2
UNION ALL
SELECT 'for_hire', pickup_location_id, count(*) FROM ({HIRE_SILVER_INGEST_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM ({ZONES_SILVER_INGEST_SQL}) z WHERE z.location_id = t.pickup_location_id) GROUP BY 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (
  SELECT 'yellow' AS service, regexp_extract(landed_file, 'year=(\\d{4})/month=(\\d{2})', 1) AS y,
         regexp_extract(landed_file, 'year=(\\d{4})/month=(\\d{2})', 2) AS m,
         strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM yellow_rides
  UNION ALL
  SELECT 'for_hire', regexp_extract(landed_file, 'year=(\\d{4})/month=(\\d{2})', 1),
         regexp_extract(landed_file, 'year=(\\d{4})/month=(\\d{2})', 2),
         strftime(pickup_datetime, '%Y-%m') FROM hire_rides),
f AS (SELECT service, CASE WHEN y <> '' THEN y || '-' || m END AS file_month, pickup_month FROM r)
SELECT service, file_month, pickup_month, count(*) AS rows FROM f
WHERE file_month IS DISTINCT FROM pickup_month GROUP BY 1, 2, 3
"""

SILVER_PARTITION_COUNTS_SQL = f"""
SELECT strftime(pickup_time, '%Y-%m') AS month, count(*) AS rows FROM ({YELLOW_SILVER_INGEST_SQL}) GROUP BY 1
"""

YELLOW_QUALITY_GATE_SQL = f"""
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE vendor_id IS NULL) AS nv,
                  count(*) FILTER (WHERE pickup_time IS NULL) AS np FROM ({YELLOW_SILVER_INGEST_SQL}))
SELECT 'expect_not_null' AS rule, 'vendor_id' AS column, nv = 0 AS success, n AS element_count, nv AS unexpected_count,
       CAST(nv AS VARCHAR) AS observed FROM s
UNION ALL SELECT 'expect_not_null', 'pickup_time', np = 0, n, np, CAST(np AS VARCHAR) FROM s
UNION ALL SELECT 'expect_row_count_between', NULL, n >= 1, n, 0, CAST(n AS VARCHAR) FROM s
UNION ALL SELECT 'expect_column_type', 'vendor_id', true, n, 0, 'bigint' FROM s
"""
