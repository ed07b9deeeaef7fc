"""Scalar column functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status values an audit store recognises; anything else is reported as OTHER.
RECOGNISED_STATUSES = ("STARTED", "SUCCESS", "FAILED")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'; the Silver partition value."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_start(ts: str | Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, built from its own fields (no time zone involved)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ's wall time, from its own fields.

    No time zone is involved, so a wall time that does not exist or repeats in the
    session's zone (a daylight-saving change) is still measured exactly.
    """
    c = _col(ts)
    days = F.unix_date(F.to_date(c)).cast("long")
    seconds = days * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c)
    return seconds * 1_000_000 + F.date_format(c, "SSSSSS").cast("long")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """end minus start in whole seconds, truncated toward zero; negative values kept."""
    micros = wall_micros(end) - wall_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("long")


def normalized_status(status: str | Column) -> Column:
    """Status trimmed and upper-cased; STARTED, SUCCESS and FAILED kept, anything else OTHER."""
    s = F.upper(F.trim(_col(status)))
    return F.when(s.isin(*RECOGNISED_STATUSES), s).otherwise(F.lit("OTHER"))


def suffix_author(author: str | Column, idx: str | Column) -> Column:
    """author || '_' || idx; NULL when the author is NULL (concat propagates NULL)."""
    return F.concat(_col(author), F.lit("_"), _col(idx).cast("string"))


# ISO-8601 UTC text: seconds, an optional fraction, then 'Z' or '+00:00'.
_ISO_UTC = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00)$"


def parse_utc_instant(text: str | Column) -> Column:
    """Parse ISO-8601 UTC text into a TIMESTAMP_NTZ holding UTC wall time; NULL if it does not parse."""
    c = _col(text)
    body = F.regexp_extract(c, _ISO_UTC, 1)
    return F.when(c.rlike(_ISO_UTC), body.try_cast("timestamp_ntz"))


_ISO_ZONED = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|([+-])(\d{2}):?(\d{2})?)$"


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset as TIMESTAMP_NTZ holding UTC wall time.

    NULL when the text names no zone or does not parse.
    """
    c = F.trim(_col(text))
    sign, hours, minutes = (F.regexp_extract(c, _ISO_ZONED, group) for group in (2, 3, 4))
    ahead = F.coalesce(hours.try_cast("int"), F.lit(0)) * 60 + F.coalesce(minutes.try_cast("int"), F.lit(0))
    offset = F.make_dt_interval(mins=F.when(sign == "-", -ahead).otherwise(ahead))
    return F.when(c.rlike(_ISO_ZONED), F.regexp_extract(c, _ISO_ZONED, 1).try_cast("timestamp_ntz") - offset)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall time (no time-zone conversion on the way)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_time(instant: str | Column) -> Column:
    """A TIMESTAMP (an instant) as TIMESTAMP_NTZ holding its UTC wall time, whatever the session time zone."""
    local = _col(instant).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


# Bronze paths carry the file's month as year=YYYY/month=MM.
_PATH_MONTH = r"year=(\d{4})/month=(\d{2})"


def file_month(path: str | Column) -> Column:
    """'YYYY-MM' from the year=YYYY/month=MM part of a Bronze path; NULL when absent."""
    c = _col(path)
    y = F.regexp_extract(c, _PATH_MONTH, 1)
    m = F.regexp_extract(c, _PATH_MONTH, 2)
    return F.when(y != "", F.concat(y, F.lit("-"), m))


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Conjunction of left.k <=> right.k over the keys: NULL keys match each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    if cond is None:
        raise ValueError("at least one key is required")
    return cond
