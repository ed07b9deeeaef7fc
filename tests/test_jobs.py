"""End-to-end behaviour of loads, streams and reports on small files and rows built here."""

import datetime as dt
import glob
import hashlib
import json
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import SourceSpec
from tidemark.jobs.silver import ingest, oplog, silver_table
from tidemark.plans.bronze import pending_inputs
from tidemark.sinks import SchemaChangeError
from tidemark.sources.raw import NEWS_RESPONSE_SCHEMA, ZONE_CSV_SCHEMA, scan_files
from tidemark.workspace import Warehouse

SPEC = SourceSpec(
    source_id="demo",
    source_path="bronze/demo/*.parquet",
    target_table="silver.demo",
    mappings=(("vendor_id", "V"), ("pickup_time", "P"), ("amount", "A")),
    merge_keys=("vendor_id", "pickup_time"),
    partition_by="pickup_time",
)
BRONZE_SCHEMA = "V long, P timestamp_ntz, A double, landed_file string, landed_at timestamp_ntz"


def d(*a):
    return dt.datetime(*a)


def bronze(spark, data):
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def table_rows(table):
    return sorted((tuple(r) for r in table.read().drop("ingested_at").collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_mixed_integer_widths_lose_no_rows(spark, scratch):
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(f"{scratch}/a")
    spark.createDataFrame([(3,), (2**40,)], "x long").write.parquet(f"{scratch}/b")
    df = scan_files(spark, [f"{scratch}/a", f"{scratch}/b"], T.StructType([T.StructField("x", T.LongType())]))
    assert sorted(r[0] for r in df.collect()) == [1, 2, 3, 2**40]


def test_unreadable_file_fails_unless_skipping_is_requested(spark, scratch):
    spark.createDataFrame([(1,)], "x long").coalesce(1).write.parquet(f"{scratch}/t")
    # a made-up unreadable file for the test: text under a .parquet name
    with open(f"{scratch}/t/broken.parquet", "w") as f:
        f.write("not parquet")
    schema = T.StructType([T.StructField("x", T.LongType())])
    with pytest.raises(Exception):
        scan_files(spark, f"{scratch}/t", schema).collect()
    tolerant = scan_files(spark, f"{scratch}/t", schema, ignore_corrupt=True, with_landing=True)
    assert [r["x"] for r in tolerant.collect()] == [1]
    listed = {os.path.basename(p) for p in glob.glob(f"{scratch}/t/*.parquet")}
    read = {os.path.basename(r[0]) for r in tolerant.select("landed_file").distinct().collect()}
    assert listed - read == {"broken.parquet"}


def test_json_envelopes_one_per_line_or_pretty(spark, scratch):
    env = {"status": "ok", "totalResults": 1, "articles": [{"source": {"id": None, "name": "S"}, "author": "a", "title": "t",
           "description": None, "url": "u", "urlToImage": None, "publishedAt": "2024-01-01T00:00:00Z", "content": "c"}]}
    os.makedirs(f"{scratch}/lines")
    os.makedirs(f"{scratch}/pretty")
    with open(f"{scratch}/lines/a.json", "w") as f:
        f.write(json.dumps(env) + "\n" + json.dumps(env) + "\n")
    with open(f"{scratch}/pretty/a.json", "w") as f:
        f.write(json.dumps(env, indent=2))
    lines = scan_files(spark, f"{scratch}/lines", NEWS_RESPONSE_SCHEMA, file_format="json", multiline=False)
    pretty = scan_files(spark, f"{scratch}/pretty", NEWS_RESPONSE_SCHEMA, file_format="json", multiline=True)
    assert lines.count() == 2 and pretty.count() == 1
    assert pretty.first()["articles"][0]["source"]["name"] == "S"


def test_zone_csv_reads_as_text_with_header(spark, scratch):
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n 2 ,Queens,Jamaica Bay ,Boro Zone\n")
    df = scan_files(spark, f"{scratch}/zones.csv", ZONE_CSV_SCHEMA, file_format="csv")
    assert [tuple(r) for r in df.collect()] == [("1", "EWR", "Newark Airport", "EWR"), (" 2 ", "Queens", "Jamaica Bay ", "Boro Zone")]


def test_loading_the_same_files_twice_gives_the_same_table(spark, scratch):
    rows = bronze(spark, [(1, d(2024, 1, 5), 10.0, "f1", d(2024, 2, 1)), (None, d(2024, 1, 6), 3.0, "f1", d(2024, 2, 1)),
                          (1, d(2024, 1, 5), 12.0, "f2", d(2024, 3, 1))])
    wh = Warehouse(f"{scratch}/wh")
    ingest(spark, SPEC, rows, wh, "2024-04-01")
    first = table_rows(silver_table(spark, wh, SPEC))
    ingest(spark, SPEC, rows, wh, "2024-04-01")
    assert table_rows(silver_table(spark, wh, SPEC)) == first == [(1, d(2024, 1, 5), 12.0), (None, d(2024, 1, 6), 3.0)]
    wh2 = Warehouse(f"{scratch}/wh2")
    ingest(spark, SPEC, rows.where("landed_file = 'f1'"), wh2, "2024-04-01")
    ingest(spark, SPEC, rows, wh2, "2024-04-01")
    assert table_rows(silver_table(spark, wh2, SPEC)) == first


def test_key_conflicts_are_quarantined_with_their_file(spark, scratch):
    rows = bronze(spark, [(1, d(2024, 1, 5), 10.0, "f1", d(2024, 2, 1)), (1, d(2024, 1, 5), 11.0, "f1", d(2024, 2, 1)),
                          (2, d(2024, 1, 5), 1.0, "f1", d(2024, 2, 1))])
    wh = Warehouse(f"{scratch}/wh")
    ingest(spark, SPEC, rows, wh, "2024-04-01")
    assert table_rows(silver_table(spark, wh, SPEC)) == [(2, d(2024, 1, 5), 1.0)]
    q = spark.read.parquet(wh.quarantine(SPEC.target_table) + "/key_conflicts")
    assert sorted((r["amount"], r["landed_file"]) for r in q.collect()) == [(10.0, "f1"), (11.0, "f1")]


def test_merge_rewrites_only_touched_months(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    ingest(spark, SPEC, bronze(spark, [(1, d(2024, 1, 5), 1.0, "f1", d(2024, 2, 1)), (1, d(2024, 2, 5), 2.0, "f1", d(2024, 2, 1))]), wh, "2024-04-01")
    table = silver_table(spark, wh, SPEC)
    jan = {p: os.path.getmtime(p) for p in glob.glob(f"{table.path}/pickup_time_month=2024-01/*.parquet")}
    ingest(spark, SPEC, bronze(spark, [(1, d(2024, 2, 5), 5.0, "f2", d(2024, 3, 1)), (2, d(2024, 2, 9), 6.0, "f2", d(2024, 3, 1))]), wh, "2024-04-01")
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{table.path}/pickup_time_month=2024-01/*.parquet")} == jan
    assert table_rows(table) == [(1, d(2024, 1, 5), 1.0), (1, d(2024, 2, 5), 5.0), (2, d(2024, 2, 9), 6.0)]
    assert not glob.glob(f"{wh.root}/_staging/silver/demo/*/merge/*.parquet")


def test_added_column_needs_schema_evolution(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    ingest(spark, SPEC, bronze(spark, [(1, d(2024, 1, 5), 1.0, "f1", d(2024, 2, 1))]), wh, "2024-04-01")
    wider = SPEC.with_mapping("fee", "A")
    late = bronze(spark, [(2, d(2024, 1, 6), 2.0, "f2", d(2024, 3, 1))])
    with pytest.raises(SchemaChangeError):
        ingest(spark, wider, late, wh, "2024-04-01")
    ingest(spark, wider, late, wh, "2024-04-01", evolve=True)
    got = {r["vendor_id"]: r["fee"] for r in silver_table(spark, wh, SPEC).read().collect()}
    assert got == {1: None, 2: 2.0}


def test_failed_load_is_audited_alerted_and_raised(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    broken = SourceSpec("broken", "p", "silver.broken", (("a", "missing_column"),), merge_keys=("a",))
    with pytest.raises(ValueError):
        ingest(spark, broken, bronze(spark, [(1, d(2024, 1, 5), 1.0, "f1", d(2024, 2, 1))]), wh, "2024-04-01")
    statuses = [r["status"] for r in oplog(spark, wh).events().orderBy("seq").collect()]
    assert statuses == ["STARTED", "FAILED"]
    alert = spark.read.parquet(wh.alerts).first()
    assert alert["subject"].endswith("broken_silver_ingest") and json.loads(alert["body"])["status"] == "FAILED"


def _write_file(spark, folder, name, data):
    bronze(spark, data).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    part = glob.glob(f"{folder}/{name}/*.parquet")[0]
    os.rename(part, f"{folder}/{name}.parquet")


def test_pending_inputs_compare_listed_paths_by_prefix(spark):
    manifest = spark.createDataFrame(
        [("2024-01", "s", None, "b/s/m=01/"), ("2024-02", "s", None, "b/s/m=02/"), ("2024-03", "s", None, "b/s/m=03/"),
         ("2024-03", "s", None, "b/s/m=03/"), ("2024-04", "s", "http://x/4", "b/S/m=04/")],
        "month string, source_id string, url string, dest_dir string",
    )
    listing = spark.createDataFrame(
        [("b/s/m=01/part.parquet", d(2024, 1, 1), 10), ("b/s/m=02/_SUCCESS", d(2024, 1, 1), 0),
         ("b/s/m=03/empty.parquet", d(2024, 1, 1), 0), ("b/s/m=04/x.parquet", d(2024, 1, 1), 5)],
        "path string, modified_at timestamp_ntz, length long",
    )
    got = sorted(r["month"] for r in pending_inputs(manifest, listing).collect())
    assert got == ["2024-02", "2024-03", "2024-04"]
    assert pending_inputs(manifest, listing.where("false")).count() == 4


def _check_rank(values, q, got):
    s = sorted(values)
    n = len(s)
    want = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    assert ranks, f"{got} is not an actual value"
    assert min(abs(r - want) for r in ranks) <= tol


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
def test_approximate_percentiles_are_actual_values_near_the_exact_rank(spark, request, dataset):
    sf_small = request.getfixturevalue(dataset)
    from tidemark.jobs import audit, trips
    from tidemark.plans.audit import run_durations
    from tidemark.sources.raw import read_audit_log

    durations = run_durations(read_audit_log(spark, sf_small)).toPandas()
    for r in audit.job_duration_percentiles(spark, sf_small).collect():
        vals = durations[durations.job_id == r["job_id"]].duration_s.tolist()
        assert r["runs"] == len(vals)
        _check_rank(vals, 0.5, r["p50_s"])
        _check_rank(vals, 0.95, r["p95_s"])
    silver = trips.yellow_silver_ingest(spark, sf_small).withColumn("month", F.date_format("pickup_time", "yyyy-MM")).toPandas()
    for r in trips.fare_percentiles_approx(spark, sf_small).collect():
        vals = silver[silver.month == r["month"]].total_amount.tolist()
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            _check_rank(vals, q, r[name])


def test_zone_csv_loads_from_bronze_with_quarantine_and_last_row_wins(spark, scratch):
    from tidemark.catalog import TAXI_ZONES
    from tidemark.jobs.trips import bronze_rows, load_source

    os.makedirs(f"{scratch}/bronze/bronze/static")
    with open(f"{scratch}/bronze/bronze/static/zone_lookup.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark,EWR\n2,Queens,Old,Boro\nx9,Bad,Row,Boro\n 2 ,Queens,New ,Boro\n")
    rows = bronze_rows(spark, f"{scratch}/bronze", TAXI_ZONES)
    wh = Warehouse(f"{scratch}/wh")
    result = load_source(spark, "unused", TAXI_ZONES, warehouse=wh, bronze=rows, processing_date="2024-04-01")
    got = sorted((r["location_id"], r["zone"]) for r in result.table.read().collect())
    assert got == [(1, "Newark"), (2, "New ")]
    bad = spark.read.parquet(wh.quarantine(TAXI_ZONES.target_table) + "/type_misfits")
    assert [r["location_id"] for r in bad.collect()] == ["x9"]


def test_glob_read_keeps_directory_columns_with_base_path(spark, scratch):
    spark.createDataFrame([(1,)], "x long").write.parquet(f"{scratch}/t/year=2024/month=01")
    schema = T.StructType([T.StructField("x", T.LongType()), T.StructField("year", T.StringType()), T.StructField("month", T.StringType())])
    df = scan_files(spark, f"{scratch}/t/year=*/month=*/*.parquet", schema, base_path=f"{scratch}/t")
    assert [tuple(r) for r in df.collect()] == [(1, "2024", "01")]


def test_sql_over_binds_frames_without_views(spark):
    from tidemark.operators.mapping import sql_over

    a = spark.createDataFrame([(1, "x")], "id long, v string")
    out = sql_over(spark, "SELECT id, upper(v) AS v FROM {src} WHERE id = 1", src=a)
    assert [tuple(r) for r in out.collect()] == [(1, "X")]


def test_long_batch_lists_are_ranked_distributed(spark, scratch, monkeypatch):
    import tidemark.jobs.silver as silver

    monkeypatch.setattr(silver.batch_ops, "SMALL_BATCH_LIST", 1)
    rows = bronze(spark, [(1, d(2024, 1, 5), 10.0, "f2", d(2024, 2, 1)), (1, d(2024, 1, 5), 12.0, "f1", d(2024, 2, 1)),
                          (2, d(2024, 1, 6), 3.0, "f1", d(2024, 2, 1)), (2, d(2024, 1, 6), 4.0, "f0", d(2024, 3, 1))])
    wh = Warehouse(f"{scratch}/wh")
    ingest(spark, SPEC, rows, wh, "2024-04-01")
    assert table_rows(silver_table(spark, wh, SPEC)) == [(1, d(2024, 1, 5), 10.0), (2, d(2024, 1, 6), 4.0)]
    assert silver.loads_table(spark, wh, SPEC).read().count() == 3


def test_merge_into_rejects_two_source_rows_for_one_key_and_leaves_table(spark, scratch):
    from tidemark.jobs.silver import merge_into
    from tidemark.operators.merge import KeyConflictError
    from tidemark.sinks import ParquetTable

    table = ParquetTable(spark, f"{scratch}/t", partition_by="ts")
    base = spark.createDataFrame([(1, d(2024, 1, 1), "a"), (2, d(2024, 2, 1), "b")], "k long, ts timestamp_ntz, v string")
    merge_into(table, base, ["k", "ts"], f"{scratch}/s1")
    bad = spark.createDataFrame([(1, d(2024, 1, 1), "x"), (1, d(2024, 1, 1), "y")], "k long, ts timestamp_ntz, v string")
    with pytest.raises(KeyConflictError):
        merge_into(table, bad, ["k", "ts"], f"{scratch}/s2")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, d(2024, 1, 1), "a"), (2, d(2024, 2, 1), "b")]
    merge_into(table, bad.limit(1).withColumn("v", F.lit(None).cast("string")), ["k", "ts"], f"{scratch}/s3")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, d(2024, 1, 1), None), (2, d(2024, 2, 1), "b")]


def test_new_bronze_files_are_found_by_listing_and_loaded_alone(spark, scratch):
    from tidemark.catalog import YELLOW_TAXI
    from tidemark.jobs.trips import load_new_files, pending_files
    from tidemark.sources.raw import YELLOW_TRIP_FIELDS

    root = f"{scratch}/bronze"

    def land(month, rows):
        data = [tuple([v, p, p + dt.timedelta(minutes=9)] + [None] * 13 + [a] + [None] * 3) for v, p, a in rows]
        folder = f"{root}/bronze/yellow_trips/year=2024/month={month}"
        spark.createDataFrame(data, YELLOW_TRIP_FIELDS).coalesce(1).write.mode("overwrite").parquet(folder)

    land("01", [(1, d(2024, 1, 5), 10.0), (2, d(2024, 1, 6), 11.0)])
    wh = Warehouse(f"{scratch}/wh")
    first = load_new_files(spark, root, YELLOW_TAXI, wh, "2024-04-01")
    assert first.rows_read == 2
    assert load_new_files(spark, root, YELLOW_TAXI, wh, "2024-04-01") is None
    land("02", [(1, d(2024, 1, 5), 15.0)])
    assert len(pending_files(spark, root, YELLOW_TAXI, wh)) == 1
    second = load_new_files(spark, root, YELLOW_TAXI, wh, "2024-04-01")
    assert second.rows_read == 1
    got = sorted((r["vendor_id"], r["total_amount"]) for r in second.table.read().collect())
    assert got == [(1, 15.0), (2, 11.0)]


def test_catalog_run_stops_at_first_failure_and_keeps_earlier_loads(spark, scratch, sf_small, monkeypatch):
    import tidemark.jobs.catalog_run as run
    from tidemark.catalog import CatalogError
    from tidemark.sources.raw import raw_path

    os.makedirs(f"{scratch}/site")
    with open(f"{scratch}/site/z.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark,EWR\n")
    manifest = spark.createDataFrame([("taxi_zones", None, f"file://{scratch}/site/z.csv", "bronze/static/")],
                                     "source_id string, month string, url string, dest_dir string")
    listing = spark.createDataFrame([], "path string, modified_at timestamp_ntz, length long")
    catalog = spark.read.parquet(raw_path(sf_small, "catalog_sources"))
    real_ingest = run.ingest

    def failing(spark_, spec, *args, **kwargs):
        if spec.source_id == "hvfhv_taxi":
            raise RuntimeError("made-up failure for the test")
        return real_ingest(spark_, spec, *args, **kwargs)

    monkeypatch.setattr(run, "ingest", failing)
    wh = Warehouse(f"{scratch}/wh")
    summary = {r["source_id"]: r for r in run.run_catalog(spark, catalog, manifest, listing, sf_small, wh, f"{scratch}/bronze").collect()}
    assert [summary[s]["status"] for s in ("yellow_taxi", "hvfhv_taxi", "taxi_zones")] == ["SUCCESS", "FAILED", "SKIPPED"]
    assert summary["yellow_taxi"]["rows_in_table"] > 0
    # A source lands its inputs when its turn comes.
    assert not os.path.exists(f"{scratch}/bronze/bronze/static/z.csv")

    bad = catalog.withColumn("mappings", F.expr("transform(mappings, m -> named_struct('target', m.target, 'source', concat(m.source, '_x')))"))
    with pytest.raises(CatalogError):
        run.run_catalog(spark, bad, manifest, listing, sf_small, Warehouse(f"{scratch}/wh2"), f"{scratch}/bronze2")
    assert not os.path.exists(f"{scratch}/bronze2")


def test_catalog_run_loads_the_files_it_lands(spark, scratch, sf_small):
    from tidemark.jobs.catalog_run import run_catalog
    from tidemark.sources.raw import YELLOW_TRIP_FIELDS, raw_path

    def publish(month, rows):
        data = [tuple([v, p, p + dt.timedelta(minutes=9)] + [None] * 13 + [a] + [None] * 3) for v, p, a in rows]
        spark.createDataFrame(data, YELLOW_TRIP_FIELDS).coalesce(1).write.parquet(f"{scratch}/site/{month}")
        name = next(n for n in os.listdir(f"{scratch}/site/{month}") if n.endswith(".parquet"))
        return ("yellow_taxi", month, f"file://{scratch}/site/{month}/{name}", f"bronze/yellow_trips/year={month[:4]}/month={month[5:]}/")

    # The second month's file corrects a trip of the first.
    inputs = [publish("2031-01", [(1, d(2031, 1, 5), 10.0), (2, d(2031, 1, 6), 11.0)]), publish("2031-02", [(1, d(2031, 1, 5), 15.0)])]
    os.makedirs(f"{scratch}/site/misc")
    with open(f"{scratch}/site/misc/zone_lookup.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n999,New,Newly landed,New\n")
    inputs.append(("taxi_zones", None, f"file://{scratch}/site/misc/zone_lookup.csv", "bronze/static/"))
    manifest = spark.createDataFrame(inputs, "source_id string, month string, url string, dest_dir string")
    listing = spark.createDataFrame([], "path string, modified_at timestamp_ntz, length long")
    catalog = spark.read.parquet(raw_path(sf_small, "catalog_sources")).where("source_id != 'hvfhv_taxi'")
    wh = Warehouse(f"{scratch}/wh")
    summary = {r["source_id"]: r for r in run_catalog(spark, catalog, manifest, listing, sf_small, wh, f"{scratch}/bronze").collect()}
    raw = spark.read.parquet(raw_path(sf_small, "yellow_rides")).count()
    assert summary["yellow_taxi"]["status"] == "SUCCESS" and summary["yellow_taxi"]["rows_read"] == raw + 3
    trips = spark.read.parquet(wh.table("silver.yellow_trips")).where("pickup_time >= '2031-01-01'")
    assert sorted((r["vendor_id"], r["total_amount"]) for r in trips.collect()) == [(1, 15.0), (2, 11.0)]
    assert spark.read.parquet(wh.table("silver.zones")).where("location_id = 999").count() == 1


def test_a_new_source_needs_only_a_catalog_row(spark, scratch, sf_small):
    from tidemark.jobs.catalog_run import run_catalog

    os.makedirs(f"{scratch}/site")
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").coalesce(1).write.parquet(f"{scratch}/site/one")
    spark.createDataFrame([(2**40, "c"), (2, "d")], "k long, v string").coalesce(1).write.parquet(f"{scratch}/site/two")
    bodies = []
    for name in ("one", "two"):
        with open(glob.glob(f"{scratch}/site/{name}/*.parquet")[0], "rb") as f:
            bodies.append((f"https://x/{name}.parquet", bytearray(f.read())))
    bodies.append(("https://x/notes.csv", bytearray(b'Text,No\n"first, line",7\nlater,7\n')))
    site = spark.createDataFrame(bodies, "url string, body binary")
    manifest = spark.createDataFrame([("bikes", "2024-01", "https://x/one.parquet", "bronze/bikes/m=01/"), ("bikes", "2024-02", "https://x/two.parquet", "bronze/bikes/m=02/"),
                                      ("notes", None, "https://x/notes.csv", "bronze/notes/"), ("lost", None, "https://x/nothing", "bronze/lost/")],
                                     "source_id string, month string, url string, dest_dir string")
    row = "source_id string, source_path string, target_table string, format string, merge_keys array<string>, partition_by string, mappings array<struct<target:string,source:string>>, url string"
    catalog = spark.createDataFrame([("zzz", "bronze/zzz/*.csv", "silver.zzz", "csv", None, None, [("a", "A")], None), ("lost", "bronze/lost/*", "silver.lost", "csv", None, None, [("a", "A")], None),
                                     ("notes", "bronze/notes/*.csv", "silver.notes", "csv", ["id"], None, [("id", "No"), ("text", "Text")], None),
                                     ("bikes", "bronze/bikes/m=*/*.parquet", "silver.bikes", None, ["id"], None, [("id", "k"), ("name", "v")], None)], row)
    listing = spark.createDataFrame([], "path string, modified_at timestamp_ntz, length long")
    wh = Warehouse(f"{scratch}/wh")
    found = run_catalog(spark, catalog, manifest, listing, sf_small, wh, f"{scratch}/lake", site=site, order=("bikes", "notes")).collect()
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in found] == [("bikes", "SUCCESS", 4, 3), ("notes", "SUCCESS", 2, 1), ("lost", "FAILED", None, None), ("zzz", "SKIPPED", None, None)]
    assert sorted(tuple(r)[:2] for r in spark.read.parquet(wh.table("silver.bikes")).collect()) == [(1, "a"), (2, "d"), (2**40, "c")]
    assert [r["text"] for r in spark.read.parquet(wh.table("silver.notes")).collect()] == ["later"]
    assert oplog(spark, wh).events().where("job_id = 'lost_catalog_run' AND status = 'FAILED'").count() == 1


def test_tolerant_read_reports_the_files_it_skipped(spark, scratch):
    from tidemark.sources.raw import scan_reporting_skipped

    spark.createDataFrame([(1,), (2,)], "x long").coalesce(1).write.parquet(f"{scratch}/t")
    # a made-up unreadable file for the test
    with open(f"{scratch}/t/broken.parquet", "w") as f:
        f.write("not parquet")
    schema = T.StructType([T.StructField("x", T.LongType())])
    rows, skipped = scan_reporting_skipped(spark, f"{scratch}/t/*.parquet", schema)
    assert sorted(r["x"] for r in rows.collect()) == [1, 2]
    assert [os.path.basename(r["path"]) for r in skipped.collect()] == ["broken.parquet"]


def test_quality_suite_reads_the_table_once(spark, sf_small):
    from tidemark.jobs import trips

    plan = trips.yellow_quality_gate(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
def test_run_durations_match_a_brute_force_pairing(spark, request, dataset):
    from tidemark.plans.audit import run_durations
    from tidemark.sources.raw import read_audit_log

    raw_root = request.getfixturevalue(dataset)
    events = read_audit_log(spark, raw_root).dropDuplicates(["seq"]).toPandas()
    events["cls"] = events.status.str.strip().str.upper()
    want = {}
    for _, g in events.groupby(["job_id", "batch_date"]):
        g = g.sort_values(["event_time", "seq"])
        start = None
        for r in g.itertuples():
            if r.cls == "STARTED":
                start = r.event_time
            elif r.cls in ("SUCCESS", "FAILED") and start is not None:
                micros = (r.event_time - start) // dt.timedelta(microseconds=1)
                want[r.seq] = int(micros / 1_000_000)
    got = {r["seq"]: r["duration_s"] for r in run_durations(read_audit_log(spark, raw_root)).collect()}
    assert got == want


def test_successful_load_leaves_no_staged_rows(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    ingest(spark, SPEC, bronze(spark, [(1, d(2024, 1, 5), 1.0, "f1", d(2024, 2, 1)), (1, d(2024, 1, 5), 2.0, "f1", d(2024, 2, 1))]), wh, "2024-04-01")
    ingest(spark, SPEC, bronze(spark, [(2, d(2024, 1, 6), 3.0, "f2", d(2024, 3, 1))]), wh, "2024-04-01")
    assert not glob.glob(f"{wh.root}/_staging/silver/demo/*/*")
    assert [r["vendor_id"] for r in silver_table(spark, wh, SPEC).read().collect()] == [2]


def test_backfill_reads_the_landed_files_once_for_all_months(spark, scratch):
    from tidemark.jobs.backfill import backfill

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    data = [(1, d(2024, m, 5), float(m), f"year=2024/month={m:02d}/a.parquet", d(2024, m, 28)) for m in (1, 2, 3)]
    summary = backfill(spark, SPEC, bronze(spark, data).mapInArrow(counted, BRONZE_SCHEMA), Warehouse(f"{scratch}/wh"))
    assert [tuple(r) for r in summary.collect()] == [(f"2024-{m:02d}", "LOADED", 1) for m in (1, 2, 3)]
    # Once for the list of months, once for the rows.
    assert read.value == 2 * len(data)
