"""Resumable monthly backfill of a Silver table.

A backfill loads Bronze month by month, in month order. Each month's load is audited
under a job id of its own, apart from the source's daily runs, with the first day of the
month as batch date. After a crash a re-run skips the months whose latest event under that
id is SUCCESS and loads the rest.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import YELLOW_TAXI, SourceSpec
from tidemark.functions import file_month
from tidemark.jobs.silver import ingest, oplog
from tidemark.jobs.trips import landed_rows
from tidemark.operators.audit import classified, latest_event
from tidemark.sinks import storage
from tidemark.sources.raw import read_audit_log
from tidemark.workspace import Warehouse, fresh_warehouse

SUMMARY_SCHEMA = "month string, status string, rows_read bigint"


def backfill_job_id(spec: SourceSpec) -> str:
    return f"{spec.source_id}_monthly_backfill"


def completed_months(events: DataFrame, job_id: str) -> set[str]:
    """Months whose month-start batch has SUCCESS as its latest event."""
    latest = latest_event(classified(events).where(F.col("job_id") == job_id), ["batch_date"], ["status_class", "event_time"])
    done = latest.where((F.col("status_class") == "SUCCESS") & (F.dayofmonth("batch_date") == 1))
    return {r[0] for r in done.select(F.date_format("batch_date", "yyyy-MM")).collect()}


def backfill(
    spark: SparkSession,
    spec: SourceSpec,
    bronze: DataFrame,
    warehouse: Warehouse,
    history: DataFrame | None = None,
    processing_date: str | None = None,
) -> DataFrame:
    """Load every Bronze month not yet recorded as loaded, oldest first; one summary row per month."""
    months = sorted(r[0] for r in bronze.select(file_month("landed_file")).distinct().collect() if r[0])
    events = oplog(spark, warehouse).events() if _has_audit(spark, warehouse) else None
    done = set()
    for ev in (history, events):
        if ev is not None:
            done |= completed_months(ev, backfill_job_id(spec))
    # The files are read once and laid out by month, so each load reads its own month only.
    staging = warehouse.staging(f"{spec.target_table}.backfill")
    by_month = bronze.withColumn("_file_month", file_month("landed_file"))
    pending = [m for m in months if m not in done]
    if pending:
        by_month.where(F.col("_file_month").isin(pending)).write.partitionBy("_file_month").parquet(staging)
    summary = []
    for m in months:
        if m in done:
            summary.append((m, "ALREADY_LOADED", 0))
            continue
        rows = spark.read.schema(bronze.schema).parquet(f"{staging}/_file_month={m}")
        result = ingest(spark, spec, rows, warehouse, processing_date, audit_batch_date=f"{m}-01", audit_job_id=backfill_job_id(spec))
        summary.append((m, "LOADED", result.rows_read))
    if pending:
        storage.remove_own(spark, staging)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _has_audit(spark: SparkSession, warehouse: Warehouse) -> bool:
    return storage.exists(spark, warehouse.audit)


def monthly_backfill_resume(spark: SparkSession, raw_root: str) -> DataFrame:
    """Resume the yellow backfill: months the run history records as loaded are skipped."""
    return backfill(spark, YELLOW_TAXI, landed_rows(spark, raw_root, YELLOW_TAXI), fresh_warehouse(spark), read_audit_log(spark, raw_root))
