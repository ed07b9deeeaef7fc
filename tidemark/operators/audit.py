"""Views over the append-only run history (audit events).

Events carry ``seq`` (write order), ``job_id``, ``batch_date``, ``event_time``, ``status``
and ``details``. A repeated write of one event keeps its ``seq``, so events are made
distinct by ``seq`` first. The latest event of a group is the one with the greatest
``event_time``, ties broken by the greater ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import normalized_status, wall_micros

# Subject prefix of a failure alert, as the alert topic expects it.
ALERT_SUBJECT_PREFIX = "🚨 Pipeline Failure: "


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``seq``.

    A repeated write of an event is an identical row, so whole-row distinct gives one row
    per ``seq``; grouping on the columns themselves keeps it a hash aggregation.
    """
    return events.distinct()


def classified(events: DataFrame) -> DataFrame:
    """Distinct events with ``status_class``: STARTED, SUCCESS, FAILED or OTHER."""
    return distinct_events(events).withColumn("status_class", normalized_status("status"))


# Status classes as small integers, so "latest status" aggregates with fixed-width buffers.
STATUS_CODES = {"OTHER": 0, "STARTED": 1, "SUCCESS": 2, "FAILED": 3}


def status_code(status_class: str | Column = "status_class") -> Column:
    c = F.col(status_class) if isinstance(status_class, str) else status_class
    code = F.lit(STATUS_CODES["OTHER"])
    for name, value in STATUS_CODES.items():
        code = F.when(c == name, F.lit(value)).otherwise(code)
    return code


def status_from_code(code: str | Column) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    out = F.lit(None).cast("string")
    for name, value in STATUS_CODES.items():
        out = F.when(c == value, F.lit(name)).otherwise(out)
    return out


def event_order() -> Column:
    """One DECIMAL(38,0) that orders events by (event_time, seq), exactly.

    Wall-time microseconds times 10^20 plus seq shifted to be non-negative (below 2^64
    < 10^20), so comparing the key compares event_time first, then seq. A single
    fixed-width key lets "latest event" run as a hash aggregation.
    """
    dec = "decimal(38,0)"
    shifted = F.col("seq").cast(dec) + F.lit(str(2**63)).cast(dec)
    return wall_micros("event_time").cast(dec) * F.lit(str(10**20)).cast(dec) + shifted


def latest_event(events: DataFrame, group: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per group, ``fields`` of the latest event (greatest event_time, then seq).

    Each field is taken with ``max_by(field, event_order())``; the key is unique per event,
    so all fields come from the same event. ``status_class`` travels as its integer code.
    """
    keyed = events.withColumn("_order", event_order())
    aggs = []
    for c in fields:
        value = status_code(c) if c == "status_class" else F.col(c)
        aggs.append(F.max_by(value, F.col("_order")).alias(c))
    out = keyed.groupBy(*group).agg(*aggs)
    if "status_class" in fields:
        out = out.withColumn("status_class", status_from_code("status_class"))
    return out.select(*group, *fields)


def latest_event_rows(events: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group, the whole latest event row.

    The latest key per group is found by a hash aggregation (one small row per group);
    the events holding those keys are then picked by an equi-join, so text columns never
    sit in an aggregation buffer.
    """
    keyed = events.withColumn("_order", event_order())
    latest = keyed.groupBy(*group).agg(F.max("_order").alias("_order"))
    return keyed.join(latest, [*group, "_order"], "left_semi").drop("_order")


def iso_text(ts: str | Column) -> Column:
    """ISO-8601 text 'yyyy-MM-ddTHH:mm:ss', with a six-digit fraction only when it is non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # The plain text of a wall time is the same in every session time zone.
    text = F.regexp_replace(c.cast("timestamp_ntz").cast("string"), " ", "T")
    frac = F.regexp_extract(text, r"\.(\d+)$", 1)
    return F.concat(F.regexp_extract(text, r"^[^.]*", 0), F.when(frac != "", F.concat(F.lit("."), F.rpad(frac, 6, "0"))).otherwise(F.lit("")))


def alert_messages(failures: DataFrame) -> DataFrame:
    """Alert subject and JSON body for failure events (job_id, event_time, details)."""
    body = F.to_json(
        F.struct(
            F.col("job_id").alias("job"),
            F.lit("FAILED").alias("status"),
            F.col("details").alias("error"),
            iso_text("event_time").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return failures.select(
        "seq",
        "job_id",
        "event_time",
        F.concat(F.lit(ALERT_SUBJECT_PREFIX), F.col("job_id")).alias("subject"),
        body.alias("body"),
    )
