"""Appending run audit events and failure alerts to their tables.

The audit table is append-only, so the full history of every job stays queryable;
the last-write-wins view of a key-value audit store is ``plans.audit.latest_status``.
Alerts go to an outbox table in the same message format a notification topic takes.
A failed audit or alert write is reported but never fails the job itself.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time

from pyspark.sql import SparkSession

from tidemark.operators.audit import alert_messages
from tidemark.sources.raw import AUDIT_SCHEMA

log = logging.getLogger("tidemark")

_lock = threading.Lock()
_last_seq = 0

# Appends to one folder from this process run one at a time: concurrent output commits
# to the same folder would clash in its temporary directory.
_append_locks: dict[str, threading.Lock] = {}


def _append_lock(path: str) -> threading.Lock:
    with _lock:
        return _append_locks.setdefault(path, threading.Lock())


def next_seq() -> int:
    """Increasing write order for events written from this process (microsecond clock)."""
    global _last_seq
    with _lock:
        _last_seq = max(_last_seq + 1, time.time_ns() // 1000)
        return _last_seq


class OpLog:
    def __init__(self, spark: SparkSession, audit_path: str, alerts_path: str):
        self.spark = spark
        self.audit_path = audit_path
        self.alerts_path = alerts_path

    def _event(self, job_id: str, status: str, details: str | None, batch_date: str):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return (next_seq(), job_id, dt.date.fromisoformat(batch_date), now, status, details)

    def record(self, job_id: str, status: str, details: str | None, batch_date: str) -> None:
        try:
            row = self._event(job_id, status, details, batch_date)
            with _append_lock(self.audit_path):
                self.spark.createDataFrame([row], AUDIT_SCHEMA).write.mode("append").parquet(self.audit_path)
        except Exception as e:  # an audit write must never fail the job
            log.error("audit write failed for %s: %s", job_id, e)

    def alert(self, job_id: str, error: str, batch_date: str) -> None:
        try:
            row = self._event(job_id, "FAILED", error, batch_date)
            msg = alert_messages(self.spark.createDataFrame([row], AUDIT_SCHEMA))
            with _append_lock(self.alerts_path):
                msg.write.mode("append").parquet(self.alerts_path)
        except Exception as e:
            log.error("alert publish failed for %s: %s", job_id, e)

    def events(self):
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
