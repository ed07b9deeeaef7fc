"""Audit and alert reports over the append-only run history.

All reports first make events distinct by ``seq`` and classify status text (trimmed,
upper-cased; STARTED, SUCCESS, FAILED, else OTHER). Every step is an aggregation or a
window partitioned by job and batch, so no job's history passes through one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import duration_seconds, hour_start, wall_micros
from tidemark.operators.audit import (
    alert_messages,
    classified,
    distinct_events,
    event_order,
    latest_event,
    latest_event_rows,
    status_code,
    status_from_code,
)


def latest_status(events: DataFrame) -> DataFrame:
    """Each job's latest status and details: what a last-write-wins audit store shows."""
    return latest_event_rows(distinct_events(events), ["job_id"]).select("job_id", "status", "details", "event_time", "seq")


def failure_alerts(events: DataFrame) -> DataFrame:
    """One alert message per distinct failure event."""
    return alert_messages(classified(events).where(F.col("status_class") == "FAILED"))


def pulse(events: DataFrame) -> DataFrame:
    """Started, succeeded, failed and other events per job; many starts and few successes mean hung work."""
    c = classified(events)
    return c.groupBy("job_id").agg(
        F.count_if(F.col("status_class") == "STARTED").alias("started"),
        F.count_if(F.col("status_class") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status_class") == "FAILED").alias("failed"),
        F.count_if(F.col("status_class") == "OTHER").alias("other"),
    )


def expected_batches(spark: SparkSession, jobs: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Every (job_id, batch_date) for the jobs on every date from first to last."""
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    jobs_df = spark.createDataFrame([(j,) for j in jobs], "job_id string")
    return jobs_df.select("job_id", F.explode(days).alias("batch_date"))


def batches_to_resume(events: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected batches, plus every batch in the log, whose latest status is not SUCCESS or that never ran."""
    c = classified(events)
    latest = latest_event(c, ["job_id", "batch_date"], ["status_class", "event_time"])
    wanted = expected.select("job_id", "batch_date").unionByName(c.select("job_id", "batch_date")).distinct()
    return (
        wanted.join(latest, ["job_id", "batch_date"], "left")
        .where(F.col("status_class").isNull() | (F.col("status_class") != "SUCCESS"))
        .select("job_id", "batch_date", F.col("status_class").alias("last_status"), F.col("event_time").alias("last_event_time"))
    )


def failure_threshold(events: DataFrame, limit: int = 2) -> DataFrame:
    """Failures per job and calendar day of event_time, flagged when over ``limit``."""
    failed = classified(events).where(F.col("status_class") == "FAILED")
    return (
        failed.groupBy("job_id", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("over_limit", F.col("failures") > F.lit(limit))
    )


def stuck_batches(events: DataFrame) -> DataFrame:
    """Batches whose latest event is a start: runs that hung or died."""
    latest = latest_event(classified(events), ["job_id", "batch_date"], ["status_class", "event_time", "seq"])
    return latest.where(F.col("status_class") == "STARTED").select(
        "job_id", "batch_date", F.col("event_time").alias("started_at"), "seq"
    )


def _per_batch(events: DataFrame) -> DataFrame:
    c = classified(events).withColumn("_order", event_order())
    return c.groupBy("job_id", "batch_date").agg(
        F.count_if(F.col("status_class") == "STARTED").alias("attempts"),
        F.count_if(F.col("status_class") == "FAILED").alias("failures"),
        F.min(F.when(F.col("status_class") == "STARTED", F.col("event_time"))).alias("first_started"),
        F.max_by(status_code("status_class"), "_order").alias("_last_code"),
        F.max_by("event_time", "_order").alias("_last_at"),
        F.max_by(F.upper(F.trim("status")), "_order").alias("_last_status"),
    ).withColumn("_last", F.struct(status_from_code("_last_code").alias("status_class"), F.col("_last_at").alias("event_time")))


def batch_attempts(events: DataFrame) -> DataFrame:
    """Per job batch: attempts, failures, first start, and how it ended."""
    return _per_batch(events).select(
        "job_id",
        "batch_date",
        "attempts",
        "failures",
        "first_started",
        F.col("_last_status").alias("final_status"),
        F.col("_last.event_time").alias("final_at"),
    )


def job_success_rate(events: DataFrame) -> DataFrame:
    """Per job and batch month: batches, batches whose latest event is SUCCESS, failed attempts."""
    per = _per_batch(events)
    return (
        per.groupBy("job_id", F.date_format("batch_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(F.col("_last.status_class") == "SUCCESS").alias("succeeded"),
            F.sum("failures").alias("failed_attempts"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("batches"))
    )


def run_durations(events: DataFrame) -> DataFrame:
    """One row per finish (SUCCESS or FAILED) with the latest start of its batch at or before it.

    "Latest start at or before" is a running value in (event_time, seq) order within a
    job batch. To keep a batch with very many events from landing in one task, it is
    computed in two levels: within each minute of a batch, then carried across minutes
    from a per-minute summary (one row per minute), which equals one running window.
    """
    c = classified(events).where(F.col("status_class") != "OTHER")
    c = c.withColumn("_minute", (wall_micros("event_time") / 60_000_000).cast("long"))
    batch = ["job_id", "batch_date"]
    is_start = F.col("status_class") == "STARTED"
    within = Window.partitionBy(*batch, "_minute").orderBy("event_time", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = c.withColumn("_local", F.last(F.when(is_start, F.col("event_time")), ignorenulls=True).over(within))
    # Latest start time of each minute; for starts ordered by (event_time, seq), the latest
    # one has the greatest event_time.
    minutes = c.groupBy(*batch, "_minute").agg(F.max(F.when(is_start, F.col("event_time"))).alias("_last"))
    before = Window.partitionBy(*batch).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carry = minutes.select(*batch, "_minute", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    ends = local.where(F.col("status_class").isin("SUCCESS", "FAILED")).join(carry, [*batch, "_minute"])
    runs = ends.withColumn("_start", F.coalesce("_local", "_carry")).where(F.col("_start").isNotNull())
    return runs.select("job_id", "batch_date", "seq", duration_seconds("_start", "event_time").alias("duration_s"))


def job_duration_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    runs = run_durations(events)
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"), F.percentile_approx("duration_s", [0.5, 0.95], accuracy).alias("_q")
    ).select("job_id", "runs", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))


def job_outages(events: DataFrame) -> DataFrame:
    """Each job's outages: the failures between two successes, or since the last one.

    An event belongs to the stretch that the next success closes, and stretches are numbered
    by the successes before. These are counted by hour first, then within the hour, so a job
    with very many events is split over tasks.
    """
    order = ["event_time", "seq"]
    ended = classified(events).where(F.col("status_class").isin("SUCCESS", "FAILED")).withColumns({"hour": hour_start("event_time"), "success": (F.col("status_class") == "SUCCESS").cast("long")})
    earlier = Window.partitionBy("job_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = ended.groupBy("job_id", "hour").agg(F.sum("success").alias("successes")).select("job_id", "hour", F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("job_id", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stretch = F.col("before") + F.coalesce(F.sum("success").over(within), F.lit(0))
    numbered = ended.join(hours, ["job_id", "hour"]).withColumn("stretch", stretch)
    failed = F.col("success") == 0
    key = F.when(failed, F.struct(*order))
    found = numbered.groupBy("job_id", "stretch").agg(
        F.min(key).alias("first"),
        F.count_if(failed).alias("failures"),
        F.count_distinct(F.when(failed, F.col("batch_date"))).alias("batches"),
        F.max_by("details", key).alias("last_error"),
        F.max(F.when(~failed, F.col("event_time"))).alias("recovered_at"),
    )
    return found.where("failures > 0").select(
        "job_id", F.col("first.seq").alias("first_seq"), F.col("first.event_time").alias("started_at"), "failures", "batches", "last_error", "recovered_at",
        duration_seconds("first.event_time", "recovered_at").alias("down_s"),
    )
