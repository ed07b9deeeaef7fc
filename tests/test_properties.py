"""Properties on random small inputs: the merge equals SQL MERGE, and a load equals applying
its files one after another."""

import datetime as dt
import uuid

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.catalog import SourceSpec
from tidemark.jobs.silver import ingest, silver_table
from tidemark.operators.merge import upsert
from tidemark.workspace import Warehouse

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 3))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


@SETTINGS
@given(target=st.lists(st.tuples(keys, values), max_size=6), source=st.lists(st.tuples(keys, values), max_size=5, unique_by=lambda r: r[0]))
def test_upsert_equals_sql_merge(spark, target, source):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k INTEGER, v VARCHAR)")
    con.execute("CREATE TABLE s (k INTEGER, v VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?)", source)
    con.execute("MERGE INTO t USING s ON t.k = s.k WHEN MATCHED THEN UPDATE SET v = s.v WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.v)")
    want = _sorted(con.execute("SELECT k, v FROM t").fetchall())
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    got = _sorted(tuple(r) for r in upsert(t, s, ["k"], null_safe=False).collect())
    assert got == want


SPEC = SourceSpec(
    source_id="prop",
    source_path="p",
    target_table="silver.prop",
    mappings=(("vendor_id", "V"), ("pickup_time", "P"), ("amount", "A")),
    merge_keys=("vendor_id", "pickup_time"),
    partition_by="pickup_time",
)
PICKUPS = [dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 2, 5, 9)]
row = st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(1, 2)), st.sampled_from(PICKUPS), st.one_of(st.none(), st.sampled_from([1.0, 2.0])))


def _sequential(rows):
    """Apply files in landing order: distinct rows, keys with several rows skipped, upsert the rest."""
    state = {}
    for f in sorted({r[0] for r in rows}):
        batch = {(v, p, a) for g, v, p, a in rows if g == f}
        per_key = {}
        for v, p, a in batch:
            per_key.setdefault((v, p), []).append(a)
        for key, amounts in per_key.items():
            if len(amounts) == 1:
                state[key] = amounts[0]
    return _sorted((v, p, a) for (v, p), a in state.items())


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=10))
def test_load_equals_files_applied_in_order_and_is_idempotent(spark, scratch, rows):
    data = [(v, p, a, f"f{f}", dt.datetime(2024, 3, 1) + dt.timedelta(days=f)) for f, v, p, a in rows]
    bronze = spark.createDataFrame(data, "V long, P timestamp_ntz, A double, landed_file string, landed_at timestamp_ntz")
    wh = Warehouse(f"{scratch}/{uuid.uuid4().hex}")
    ingest(spark, SPEC, bronze, wh, "2024-04-01")
    table = silver_table(spark, wh, SPEC)
    if not table.exists():
        assert _sequential(rows) == []
        return
    got = _sorted(tuple(r) for r in table.read().drop("ingested_at").collect())
    assert got == _sequential(rows)
    again = Warehouse(f"{scratch}/{uuid.uuid4().hex}")
    ingest(spark, SPEC, bronze, again, "2024-04-01")
    ingest(spark, SPEC, bronze.withColumn("landed_at", bronze["landed_at"]), again, "2024-04-01")
    assert _sorted(tuple(r) for r in silver_table(spark, again, SPEC).read().drop("ingested_at").collect()) == got
