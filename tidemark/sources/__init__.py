"""Readers for raw inputs (Bronze trip files, the zone CSV, news envelopes, run history)
and the Bronze storage operations (listing checks, landing)."""

from tidemark.sources.raw import (
    AUDIT_SCHEMA,
    HIRE_RAW_SCHEMA,
    NEWS_ENVELOPE_SCHEMA,
    YELLOW_RAW_SCHEMA,
    ZONE_CSV_SCHEMA,
    read_audit_log,
    read_hire_rides,
    read_news_envelopes,
    read_raw,
    read_yellow_rides,
    read_zone_lookup,
    raw_path,
    scan_files,
)

__all__ = [
    "AUDIT_SCHEMA",
    "HIRE_RAW_SCHEMA",
    "NEWS_ENVELOPE_SCHEMA",
    "YELLOW_RAW_SCHEMA",
    "ZONE_CSV_SCHEMA",
    "raw_path",
    "read_audit_log",
    "read_hire_rides",
    "read_news_envelopes",
    "read_raw",
    "read_yellow_rides",
    "read_zone_lookup",
    "scan_files",
]
