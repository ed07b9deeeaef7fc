"""Audit and alert reports over the run history table ``audit_log`` of a raw folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import DEFAULT_CATALOG
from tidemark.plans import audit
from tidemark.sources.raw import read_audit_log

# Jobs expected to run once per day: the catalog loads and the two news jobs.
DAILY_JOBS = tuple(s.job_id for s in DEFAULT_CATALOG) + ("news_multiply", "news_quality_gate")


def audit_latest_status(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.latest_status(read_audit_log(spark, raw_root))


def failure_alerts(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.failure_alerts(read_audit_log(spark, raw_root))


def audit_pulse(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.pulse(read_audit_log(spark, raw_root))


def batches_to_resume(spark: SparkSession, raw_root: str, year: int = 2024) -> DataFrame:
    expected = audit.expected_batches(spark, DAILY_JOBS, dt.date(year, 1, 1), dt.date(year, 12, 31))
    return audit.batches_to_resume(read_audit_log(spark, raw_root), expected)


def failure_threshold(spark: SparkSession, raw_root: str, limit: int = 2) -> DataFrame:
    return audit.failure_threshold(read_audit_log(spark, raw_root), limit)


def stuck_batches(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.stuck_batches(read_audit_log(spark, raw_root))


def job_outages(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.job_outages(read_audit_log(spark, raw_root))


def job_success_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.job_success_rate(read_audit_log(spark, raw_root))


def job_duration_percentiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.job_duration_percentiles(read_audit_log(spark, raw_root))


def batch_attempts(spark: SparkSession, raw_root: str) -> DataFrame:
    return audit.batch_attempts(read_audit_log(spark, raw_root))


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

_EVENTS = """
(SELECT *, CASE WHEN upper(trim(status)) IN ('STARTED', 'SUCCESS', 'FAILED') THEN upper(trim(status)) ELSE 'OTHER' END AS cls
 FROM (SELECT DISTINCT * FROM audit_log))
"""

AUDIT_LATEST_STATUS_SQL = """
SELECT job_id, status, details, event_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM audit_log)) WHERE rn = 1
"""

FAILURE_ALERTS_SQL = f"""
SELECT seq, job_id, event_time, '🚨 Pipeline Failure: ' || job_id AS subject,
       json_object('job', job_id, 'status', 'FAILED', 'error', details,
                   'timestamp', CASE WHEN microsecond(event_time) % 1000000 = 0
                                     THEN strftime(event_time, '%Y-%m-%dT%H:%M:%S')
                                     ELSE strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') END)::VARCHAR AS body
FROM {_EVENTS} WHERE cls = 'FAILED'
"""

AUDIT_PULSE_SQL = f"""
SELECT job_id, count(*) FILTER (WHERE cls = 'STARTED') AS started, count(*) FILTER (WHERE cls = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE cls = 'FAILED') AS failed, count(*) FILTER (WHERE cls = 'OTHER') AS other
FROM {_EVENTS} GROUP BY 1
"""

BATCHES_TO_RESUME_SQL = f"""
WITH e AS {_EVENTS},
latest AS (SELECT job_id, batch_date, cls, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, batch_date ORDER BY event_time DESC, seq DESC) AS rn FROM e) WHERE rn = 1),
expected AS (
  SELECT j.job_id, CAST(d.d AS DATE) AS batch_date
  FROM (VALUES ('yellow_taxi_silver_ingest'), ('hvfhv_taxi_silver_ingest'), ('taxi_zones_silver_ingest'),
               ('news_multiply'), ('news_quality_gate')) j(job_id),
       range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) d(d)
  UNION SELECT job_id, batch_date FROM e)
SELECT x.job_id, x.batch_date, l.cls AS last_status, l.event_time AS last_event_time
FROM expected x LEFT JOIN latest l ON x.job_id = l.job_id AND x.batch_date = l.batch_date
WHERE l.cls IS NULL OR l.cls <> 'SUCCESS'
"""

FAILURE_THRESHOLD_SQL = f"""
SELECT job_id, CAST(event_time AS DATE) AS day, count(*) AS failures, count(*) > 2 AS over_limit
FROM {_EVENTS} WHERE cls = 'FAILED' GROUP BY 1, 2
"""

STUCK_BATCHES_SQL = f"""
SELECT job_id, batch_date, event_time AS started_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, batch_date ORDER BY event_time DESC, seq DESC) AS rn FROM {_EVENTS})
WHERE rn = 1 AND cls = 'STARTED'
"""

BATCH_ATTEMPTS_SQL = f"""
WITH e AS {_EVENTS},
agg AS (SELECT job_id, batch_date, count(*) FILTER (WHERE cls = 'STARTED') AS attempts,
               count(*) FILTER (WHERE cls = 'FAILED') AS failures,
               min(event_time) FILTER (WHERE cls = 'STARTED') AS first_started FROM e GROUP BY 1, 2),
latest AS (SELECT job_id, batch_date, upper(trim(status)) AS last_status, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, batch_date ORDER BY event_time DESC, seq DESC) AS rn FROM e) WHERE rn = 1)
SELECT a.job_id, a.batch_date, attempts, failures, first_started, l.last_status AS final_status, l.event_time AS final_at
FROM agg a JOIN latest l USING (job_id, batch_date)
"""

JOB_SUCCESS_RATE_SQL = f"""
WITH b AS ({BATCH_ATTEMPTS_SQL})
SELECT job_id, strftime(batch_date, '%Y-%m') AS month, count(*) AS batches,
       count(*) FILTER (WHERE final_status = 'SUCCESS') AS succeeded, sum(failures)::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE final_status = 'SUCCESS') / count(*) AS success_rate
FROM b GROUP BY 1, 2
"""

JOB_OUTAGES_SQL = """
WITH e AS (
  SELECT DISTINCT ON (seq) *, upper(trim(status)) = 'FAILED' AS failed FROM audit_log WHERE upper(trim(status)) IN ('SUCCESS', 'FAILED')),
n AS (
  SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY job_id ORDER BY event_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
  FROM e),
o AS (
  SELECT job_id, stretch, min(event_time) FILTER (failed) AS started_at, arg_min(seq, (event_time, seq)) FILTER (failed) AS first_seq,
         count(*) FILTER (failed) AS failures, count(DISTINCT batch_date) FILTER (failed) AS batches,
         arg_max(struct_pack(d := details), (event_time, seq)) FILTER (failed) AS last, max(event_time) FILTER (NOT failed) AS recovered_at
  FROM n GROUP BY ALL)
SELECT job_id, first_seq, started_at, failures, batches, last.d AS last_error, recovered_at, date_sub('second', started_at, recovered_at) AS down_s
FROM o WHERE failures > 0
"""
