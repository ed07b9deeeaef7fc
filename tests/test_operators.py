"""Edge cases of the operators, on small rows built here (including NULLs and repeats)."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import CatalogError, SourceSpec, validate_catalog
from tidemark.operators.batches import latest_per_key, per_batch_rows
from tidemark.operators.mapping import enforce_types, map_columns, stamp_ingested_at
from tidemark.operators.merge import KeyConflictError, check_unique_keys, match_on_keys, upsert
from tidemark.sinks import ParquetTable
from tidemark.sources.raw import NEWS_ENVELOPE_SCHEMA


def rows(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_map_columns_renames_in_order_and_drops_unmapped(spark):
    df = spark.createDataFrame([(1, "x", 2.5, "a"), (1, "x", 2.5, "b")], "raw_id long, raw_ts string, raw_val double, extra string")
    out = map_columns(df, [("id", "raw_id"), ("ts", "raw_ts"), ("val", "raw_val")]).distinct()
    assert out.columns == ["id", "ts", "val"]
    assert out.collect() == [(1, "x", 2.5)]


def test_map_columns_rejects_missing_column(spark):
    df = spark.createDataFrame([(1,)], "raw_id long")
    with pytest.raises(ValueError):
        map_columns(df, [("id", "raw_id"), ("ts", "raw_ts")])


def test_stamp_ingested_at_validates_date(spark):
    df = spark.createDataFrame([(1,)], "a long")
    assert stamp_ingested_at(df, "2024-05-01").first()["ingested_at"] == "2024-05-01"
    with pytest.raises(ValueError):
        stamp_ingested_at(df, "05/01/2024")


def test_enforce_types_flags_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(" 12 ", "x"), ("abc", "y"), (None, "z")], "id string, name string")
    out = {r["name"]: (r["id"], r["quarantined"]) for r in enforce_types(df, {"id": T.IntegerType()}).collect()}
    assert out == {"x": (12, False), "y": (None, True), "z": (None, False)}


def test_merge_branches_match_sql_merge(spark):
    # target (1,a) (1,b) (2,c) (NULL,n); source (1,NULL) (3,i) (3,j) (NULL,n); keys compared with '='
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(1, None), (3, "i"), (3, "j"), (None, "n")], "k long, v string")
    kept, updated, inserted = match_on_keys(target, source, ["k"])
    got = rows(kept.unionByName(updated).unionByName(inserted))
    assert got == rows(spark.createDataFrame([(1, None), (1, None), (2, "c"), (3, "i"), (3, "j"), (None, "n"), (None, "n")], "k long, v string"))


def test_upsert_null_safe_and_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "c"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(1, None), (None, "m"), (4, "d")], "k long, v string")
    assert rows(upsert(target, source, ["k"])) == [(1, None), (2, "c"), (4, "d"), (None, "m")]
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string")
    with pytest.raises(KeyConflictError):
        check_unique_keys(dup, ["k"])


def test_batches_quarantine_conflicts_and_latest_batch_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    mapped = spark.createDataFrame(
        [
            (1, "a", t1, "f1"),
            (1, "a", t1, "f1"),  # exact copy: not a conflict
            (2, "b", t1, "f1"),
            (2, "B", t1, "f1"),  # same key, other value in one file: conflict
            (None, "n", t1, "f1"),
            (1, "z", t2, "f2"),
            (2, "q", t2, "f2"),
            (None, "m", t2, "f2"),
        ],
        "k long, v string, landed_at timestamp_ntz, landed_file string",
    )
    per = per_batch_rows(mapped, ["k"])
    conflicts = [(r["k"], r["landed_file"]) for r in per.where("conflict").collect()]
    assert conflicts == [(2, "f1")]
    clean = per.where(~F.col("conflict")).drop("conflict")
    final = latest_per_key(clean, ["k"]).select("k", "v")
    assert rows(final) == [(1, "z"), (2, "q"), (None, "m")]


def _article(title, author, source):
    # (source, author, title, description, url, urlToImage, publishedAt, content)
    return (source, author, title, None, f"u-{title}", None, "2024-01-01T00:00:00Z", None)


def _envelopes(spark):
    data = [
        (1, "p1", dt.datetime(2024, 1, 1), "ok", 2, [_article("t1", "ann", ("i", "S1")), _article("t2", None, None)]),
        (2, "p2", dt.datetime(2024, 1, 2), "ok", 0, []),
        (3, "p3", dt.datetime(2024, 1, 3), "error", None, None),
    ]
    return spark.createDataFrame(data, NEWS_ENVELOPE_SCHEMA)


def test_catalog_validation_rejects_bad_mappings():
    good = SourceSpec("s", "p", "t", (("a", "A"), ("b", "B")), merge_keys=("a",), partition_by="b")
    validate_catalog([good], {"s": ["A", "B"]})
    with pytest.raises(CatalogError):
        validate_catalog([good], {"s": ["A"]})
    with pytest.raises(CatalogError):
        validate_catalog([SourceSpec("s", "p", "t", (("a", "A"),), merge_keys=("x",))], {"s": ["A"]})


def test_scale_settings_size_partitions_to_the_input():
    from tidemark.settings import scale_settings

    small = scale_settings(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_utc_wall_time_ignores_the_session_time_zone(spark):
    from tidemark.functions import utc_wall_time

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got.append(spark.range(1).select(utc_wall_time(F.timestamp_seconds(F.lit(1_700_000_000))).alias("t")).first()["t"])
        assert got == [dt.datetime(2023, 11, 14, 22, 13, 20)] * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_key_history_ranked_matches_the_column_ordered_form(spark):
    from tidemark.operators.batches import batch_ranks, key_load_history, key_load_history_ranked

    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    clean = spark.createDataFrame(
        [(1, t1, "f1", 5.0), (1, t2, "f2", 5.0), (2, t1, "f1", 1.0), (2, t3, "f3", None), (None, t2, "f2", 7.0), (None, t3, "f3", 8.0), (3, t3, "f3", 1.0)],
        "k long, landed_at timestamp_ntz, landed_file string, v double",
    )
    ranks = batch_ranks(spark, clean.select("landed_at", "landed_file").distinct(), [(t1, "f1"), (t2, "f2"), (t3, "f3")])
    want = [(1, 2, "f1", "f2", False), (2, 2, "f1", "f3", True), (None, 2, "f2", "f3", True)]
    assert rows(key_load_history(clean, ["k"])) == rows(key_load_history_ranked(clean, ["k"], ranks)) == rows(spark.createDataFrame(want, "k long, loads long, first_file string, last_file string, changed boolean"))


def test_hour_start_does_not_depend_on_the_session_time_zone(spark):
    from tidemark.functions import hour_start

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:45:10' AS t").select(hour_start("t").alias("h")).first()["h"]
            assert got == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ntz_literal_keeps_wall_time_in_any_session_zone(spark):
    from tidemark.functions import ntz_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = spark.range(1).select(ntz_literal(dt.datetime(2024, 1, 1)).alias("t")).first()["t"]
            assert got == dt.datetime(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_duration_seconds_truncates_and_ignores_the_session_zone(spark):
    from tidemark.functions import duration_seconds

    before = spark.conf.get("spark.sql.session.timeZone")
    pairs = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 2, 30)),  # 02:30 does not exist in New York
         (dt.datetime(2024, 3, 10, 3, 0, 0, 700000), dt.datetime(2024, 3, 10, 3, 0)),
         (dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1, 0, 0, 1, 999999))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in pairs.select(duration_seconds("s", "e")).collect()] == [1860, 0, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_latest_status_breaks_equal_times_by_seq_and_resume_lists_unstarted(spark):
    from tidemark.plans.audit import batches_to_resume, expected_batches, latest_status
    from tidemark.sources.raw import AUDIT_SCHEMA

    day = dt.date(2024, 1, 2)
    t = dt.datetime(2024, 1, 2, 3, 0)
    events = spark.createDataFrame(
        [(1, "j", day, t, "STARTED", None), (3, "j", day, t, "SUCCESS", "done"), (2, "j", day, t, "FAILED", "x"),
         (2, "j", day, t, "FAILED", "x")],  # the same event written twice
        AUDIT_SCHEMA,
    )
    assert [tuple(r) for r in latest_status(events).collect()] == [("j", "SUCCESS", "done", t, 3)]
    expected = expected_batches(spark, ["j", "k"], dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    got = sorted((r["job_id"], str(r["batch_date"]), r["last_status"]) for r in batches_to_resume(events, expected).collect())
    assert got == [("j", "2024-01-01", None), ("k", "2024-01-01", None), ("k", "2024-01-02", None)]


def test_run_durations_carry_starts_across_minutes(spark):
    from tidemark.plans.audit import run_durations
    from tidemark.sources.raw import AUDIT_SCHEMA

    day = dt.date(2024, 1, 2)
    def t(m, s=0):
        return dt.datetime(2024, 1, 2, 3, m, s)

    events = spark.createDataFrame(
        [(1, "j", day, t(0), "STARTED", None), (2, "j", day, t(5), "FAILED", None),  # start carried from an earlier minute
         (3, "j", day, t(5, 30), "STARTED", None), (4, "j", day, t(5, 40), "SUCCESS", None),  # start in the same minute
         (6, "j", day, t(9), "SUCCESS", None), (5, "j", day, t(9), "STARTED", None),  # equal times: seq orders them
         (7, "k", day, t(1), "FAILED", None)],  # no start at all
        AUDIT_SCHEMA,
    )
    got = sorted((r["seq"], r["duration_s"]) for r in run_durations(events).collect())
    assert got == [(2, 300), (4, 10), (6, 0)]


def test_event_order_key_sorts_like_time_then_seq(spark):
    from tidemark.operators.audit import event_order

    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0, 1), -(2**63)),
        (dt.datetime(2024, 1, 1), 2**63 - 1),
        (dt.datetime(2024, 1, 1), -5),
        (dt.datetime(2024, 1, 1), 7),
        (dt.datetime(1969, 12, 31, 23, 59, 59), 3),
        (dt.datetime(2024, 1, 1, 0, 0, 1), 0),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, seq long").withColumn("k", event_order())
    by_key = [(r["event_time"], r["seq"]) for r in df.orderBy("k").collect()]
    assert by_key == sorted(rows)


def test_strict_declared_cast_fails_on_values_that_do_not_fit(spark):
    from tidemark.operators.mapping import cast_declared

    ok = spark.createDataFrame([("12", "a")], "id string, name string")
    assert cast_declared(ok, {"id": T.IntegerType()}).first()["id"] == 12
    bad = spark.createDataFrame([("x1", "a")], "id string, name string")
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            cast_declared(bad, {"id": T.IntegerType()}).collect()


def test_warehouse_setting_takes_precedence_over_the_checkpoint_folder(spark, tmp_path):
    from tidemark.workspace import WAREHOUSE_CONF, shared_root

    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "wh"))
    try:
        assert shared_root(spark) == str(tmp_path / "wh")
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert shared_root(spark).endswith("/tidemark")


def test_tables_keep_random_ids_in_little_room(spark, scratch):
    table = ParquetTable(spark, f"{scratch}/ids")
    table.create(spark.range(20_000).select(F.expr("uuid()").alias("id")))
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/ids/*.parquet"))
    assert table.read().distinct().count() == 20_000 and 0 < stored < 20_000 * 25
