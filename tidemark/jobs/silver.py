"""Bronze to Silver loads.

``ingest`` loads one source's pending Bronze batches into its Silver table:

1. pending batches are the landed files not yet recorded in the table's load list;
2. rows are mapped to Silver names and declared types; rows whose values do not fit
   the declared types are quarantined;
3. with merge keys, each batch's rows are reduced to one distinct row per key, keys
   with several distinct rows in one batch are quarantined with their file name, and
   the latest batch wins per key (see ``operators.batches``); the result is created as
   the table on the first load and merged into it afterwards, rewriting only the months
   it touches; without merge keys, distinct rows not yet present are inserted;
4. the clean per-batch rows are appended to the load history, which keeps earlier
   states of the table readable, and the batches to the load list.

Files may be loaded in any order. Each row of a keyed table keeps the batch that gave it, so
an older file never overwrites newer values. The load list is written last and names the load:
what a load that failed before has left in the history or in quarantine does not count, and
the next run loads its files again.

Audit events STARTED and SUCCESS or FAILED are appended under ``<source>_silver_ingest``;
a failure also publishes an alert and is re-raised.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.catalog import SourceSpec
from tidemark.functions import month_text, ntz_literal
from tidemark.operators import batches as batch_ops
from tidemark.operators.batches import (
    BATCH_ORDER,
    batch_ranks,
    conflict_rows,
    latest_per_key,
    latest_per_key_ranked,
    per_batch_rows,
)
from tidemark.operators.mapping import does_not_fit, enforce_types, map_columns, resolve_processing_date
from tidemark.operators.merge import check_unique_keys, insert_missing, upsert
from tidemark.sinks import ParquetTable, storage
from tidemark.sinks.oplog import OpLog, next_seq
from tidemark.workspace import Warehouse

# A row's place in its file, where the later of two rows with one key is to win.
ROW_POSITION = "_row_pos"

# The batch that gave a row, kept with it in keyed tables.
ROW_VERSION = T.StructType([T.StructField("landed_at", T.TimestampNTZType()), T.StructField("landed_file", T.StringType())])


@dataclass
class LoadResult:
    source_id: str
    target_table: str
    status: str
    rows_read: int
    rows_in_table: int | None
    table: ParquetTable


def oplog(spark: SparkSession, warehouse: Warehouse) -> OpLog:
    return OpLog(spark, warehouse.audit, warehouse.alerts)


def silver_schema(spec: SourceSpec, mapped: DataFrame) -> T.StructType:
    fields = [mapped.schema[t] for t in spec.targets]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields] + [T.StructField("ingested_at", T.StringType(), True)])


def silver_table(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec) -> ParquetTable:
    return ParquetTable(spark, warehouse.table(spec.target_table), partition_by=spec.partition_by, hidden=ROW_VERSION if spec.merge_keys else None)


def loads_table(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec) -> ParquetTable:
    """The files that finished loads have loaded: ``landed_file``, ``landed_at``, ``loaded_for``, ``load_id``."""
    return ParquetTable(spark, f"{warehouse.root}/_loads/{spec.target_table.replace('.', '/')}")


def history_table(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec) -> ParquetTable:
    """Append-only clean rows of every batch, with landed_file, landed_at and load_id.

    It also holds rows of loads that failed or were rolled back; ``load_history`` leaves them out.
    """
    return ParquetTable(spark, warehouse.history(spec.target_table))


def rollbacks_table(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec) -> ParquetTable:
    """What rollbacks undid: all earlier loads of files that landed after ``as_of``."""
    return ParquetTable(spark, f"{warehouse.root}/_rollbacks/{spec.target_table.replace('.', '/')}")


def changes_table(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec) -> ParquetTable:
    """The months that each load or rollback touched: ``change_id``, ``month``.

    Written before the table is, so a month that a failed load reached counts as touched too.
    An unpartitioned table has one entry per change, without a month.
    """
    return ParquetTable(spark, f"{warehouse.root}/_changes/{spec.target_table.replace('.', '/')}")


def _of_finished_loads(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec, rows: DataFrame, until: int | None = None) -> DataFrame:
    finished = loads_table(spark, warehouse, spec).read().select("load_id").distinct()
    if until is not None:
        finished = finished.where(F.col("load_id") <= until)
    return rows.join(finished, "load_id", "left_semi")


def load_history(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec, until: int | None = None) -> DataFrame:
    """The clean rows of every batch that the table's present state rests on.

    Loads and rollbacks are one timeline, in the order of their ids. ``until`` is a load's or
    rollback's id and gives the history as it was right after that, so a state that was rolled
    back can still be read.
    """
    rows = _of_finished_loads(spark, warehouse, spec, history_table(spark, warehouse, spec).read(), until)
    rollbacks = rollbacks_table(spark, warehouse, spec)
    if rollbacks.exists():
        # One row per rollback that someone has asked for.
        undone = F.broadcast(rollbacks.read().where(F.lit(until is None) | (F.col("rollback_id") <= F.lit(until))))
        rows = rows.join(undone, (rows["load_id"] < undone["rollback_id"]) & (rows["landed_at"] > undone["as_of"]), "left_anti")
    return rows.drop("load_id")


def quarantined(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec, reason: str) -> DataFrame | None:
    """Rows that finished loads quarantined as ``key_conflicts`` or ``type_misfits``; None without any."""
    side = ParquetTable(spark, f"{warehouse.quarantine(spec.target_table)}/{reason}")
    if not side.exists() or not loads_table(spark, warehouse, spec).exists():
        return None
    return _of_finished_loads(spark, warehouse, spec, side.read(), None).drop("load_id")


def pending_batches(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec, bronze: DataFrame) -> DataFrame:
    """Bronze rows of batches not yet loaded (anti join against the small load list)."""
    loads = loads_table(spark, warehouse, spec)
    if not loads.exists():
        return bronze
    done = loads.read().select(*BATCH_ORDER)
    cond = bronze["landed_file"].eqNullSafe(done["landed_file"]) & bronze["landed_at"].eqNullSafe(done["landed_at"])
    return bronze.join(done, cond, "left_anti")


_table_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def _table_lock(path: str) -> threading.Lock:
    """One lock per table path: loads of one table from this process run one at a time."""
    with _locks_guard:
        return _table_locks.setdefault(path, threading.Lock())


def ingest(
    spark: SparkSession,
    spec: SourceSpec,
    bronze: DataFrame,
    warehouse: Warehouse,
    processing_date: str | None = None,
    *,
    evolve: bool = False,
    as_one_batch: bool = False,
    last_row_wins: bool = False,
    audit_batch_date: str | None = None,
    audit_job_id: str | None = None,
) -> LoadResult:
    """Load the pending batches of ``bronze`` (raw rows with landed_file, landed_at) into Silver.

    ``as_one_batch`` treats all pending rows as a single batch, named after the latest of its
    files. ``last_row_wins`` settles
    a key held by several rows of one batch by the row's position in its file instead
    of quarantining it. ``evolve`` lets the batch add columns to an existing table.
    """
    day = resolve_processing_date(processing_date)
    batch_date = audit_batch_date or day
    job_id = audit_job_id or spec.job_id
    ops = oplog(spark, warehouse)
    ops.record(job_id, "STARTED", f"Source: {spec.source_id}", batch_date)
    try:
        with _table_lock(warehouse.table(spec.target_table)):
            result = _load(spark, spec, bronze, warehouse, day, evolve, as_one_batch, last_row_wins)
    except Exception as e:
        ops.record(job_id, "FAILED", str(e), batch_date)
        ops.alert(job_id, str(e), batch_date)
        raise
    ops.record(job_id, "SUCCESS", f"Target: {spec.target_table}", batch_date)
    return result


@dataclass
class _Run:
    """What one load works with: the source, its table, the run's staging folder and date."""

    spark: SparkSession
    spec: SourceSpec
    warehouse: Warehouse
    table: ParquetTable
    day: str
    staging: str
    evolve: bool
    load_id: int


def _load(spark, spec, bronze, warehouse, day, evolve, as_one_batch, last_row_wins) -> LoadResult:
    run = _Run(spark, spec, warehouse, silver_table(spark, warehouse, spec), day, warehouse.staging(spec.target_table), evolve, next_seq())
    if last_row_wins and ROW_POSITION not in bronze.columns:
        # Positions are taken straight after the scan, before any join could reorder rows.
        bronze = bronze.withColumn(ROW_POSITION, F.monotonically_increasing_id())
    pending = pending_batches(spark, warehouse, spec, bronze)
    batches = pending.select(*BATCH_ORDER).distinct()
    # A run's batch list is collected only when it is short (a checked bound); longer
    # lists stay distributed.
    listed = batches.limit(batch_ops.SMALL_BATCH_LIST + 1).collect()
    if not listed:
        return LoadResult(spec.source_id, spec.target_table, "SUCCESS", 0, None, run.table)
    batch_list = [tuple(r) for r in listed] if len(listed) <= batch_ops.SMALL_BATCH_LIST else None
    unnamed = any(None in b for b in batch_list) if batch_list else batches.where("landed_file IS NULL OR landed_at IS NULL").limit(1).count()
    if unnamed:
        # Such rows would all count as one batch, and later files as already loaded.
        raise ValueError(f"{spec.source_id}: Bronze rows without landed_file or landed_at")

    read = Observation(f"read_{uuid.uuid4().hex}")
    pending = pending.observe(read, F.count(F.lit(1)).alias("rows"))
    batch = {}
    if as_one_batch:
        one = max(batch_list) if batch_list else tuple(batches.agg(F.max(F.struct(*BATCH_ORDER)).alias("b")).select("b.*").first())
        batch = {"landed_at": ntz_literal(one[0]), "landed_file": F.lit(one[1])}
        pending = pending.withColumns(batch)
        batch_list = [one]
    keep = list(BATCH_ORDER) + ([ROW_POSITION] if last_row_wins else [])
    mapped = map_columns(pending, spec.mappings, keep=keep)

    # Values that do not fit a declared type go to quarantine, not to the table.
    misfits = None
    if spec.types:
        misfits = mapped.where(does_not_fit(mapped, spec.types))
        mapped = enforce_types(mapped, spec.types, flag="_misfit").where(~F.col("_misfit")).drop("_misfit")

    # The months the batch touches are gathered while it is staged (a few values per run).
    seen = Observation(f"months_{uuid.uuid4().hex}")
    if spec.partition_by:
        month = month_text(spec.partition_by)
        mapped = mapped.observe(seen, F.collect_set(month).alias("months"), F.count_if(month.isNull()).alias("no_month"))

    if spec.merge_keys:
        ranks = batch_ranks(spark, batches, batch_list, f"{run.staging}/ranks")
        single = batch_list is not None and len(batch_list) == 1
        order_col = ROW_POSITION if last_row_wins else None
        _upsert_batches(run, mapped, ranks, single, order_col, seen, lambda: pending_batches(spark, warehouse, spec, bronze).withColumns(batch))
    else:
        _insert_new_rows(run, mapped.drop(*keep), seen)
    rows_read = read.get.get("rows", 0)

    if misfits is not None and misfits.limit(1).count():
        ParquetTable(spark, warehouse.quarantine(spec.target_table) + "/type_misfits").append(misfits.drop(*keep).withColumn("load_id", F.lit(run.load_id)))

    loaded = spark.createDataFrame(listed, batches.schema) if len(listed) <= batch_ops.SMALL_BATCH_LIST else batches
    loads_table(spark, warehouse, spec).append(loaded.withColumns({"loaded_for": F.lit(day), "load_id": F.lit(run.load_id)}))
    # Everything that read the staged rows has run; this run's staging folder goes. After
    # a failure it stays, so the staged rows can be inspected or replayed.
    if storage.exists(spark, run.staging):
        storage.remove_own(spark, run.staging)
    return LoadResult(spec.source_id, spec.target_table, "SUCCESS", rows_read, None, run.table)


def record_change(spark: SparkSession, warehouse: Warehouse, spec: SourceSpec, change_id: int, months: list[str | None]) -> None:
    changes_table(spark, warehouse, spec).append(spark.createDataFrame([(change_id, m) for m in months], "change_id long, month string"))


def _upsert_batches(run: _Run, mapped: DataFrame, ranks: DataFrame | None, single: bool, order_col, seen: Observation, raw_pending) -> None:
    """Keyed sources: resolve the batches, quarantine key conflicts, upsert, keep history."""
    spark, spec = run.spark, run.spec
    keys = list(spec.merge_keys)
    if ranks is not None:
        # Each batch is named by a numeric rank in batch order; the small rank table is
        # broadcast, so the shuffles group on (key, rank) instead of carrying file names.
        by_batch = mapped["landed_at"].eqNullSafe(ranks["landed_at"]) & mapped["landed_file"].eqNullSafe(ranks["landed_file"])
        ranked = mapped.join(F.broadcast(ranks), by_batch).select(*[mapped[c] for c in mapped.columns if c not in BATCH_ORDER], ranks["batch_rank"])
        per_batch = per_batch_rows(ranked, keys, ["batch_rank"], order_within_batch=order_col)
    else:
        per_batch = per_batch_rows(mapped, keys, BATCH_ORDER, order_within_batch=order_col)
    conflicts = Observation(f"conflicts_{uuid.uuid4().hex}")
    per_batch = per_batch.observe(conflicts, F.count_if("conflict").alias("n"))
    # Stage the per-batch rows: this cuts the lineage back to Bronze, so later steps
    # and retries after a lost executor read the staged files, not the raw scan.
    per_batch.write.mode("overwrite").parquet(f"{run.staging}/batches")
    staged = spark.read.parquet(f"{run.staging}/batches")
    if ranks is not None:
        staged = staged.join(F.broadcast(ranks), "batch_rank")
    if conflicts.get.get("n", 0):
        plain = map_columns(raw_pending(), spec.mappings, keep=list(BATCH_ORDER))
        ParquetTable(spark, run.warehouse.quarantine(spec.target_table) + "/key_conflicts").append(conflict_rows(plain, staged, keys).withColumn("load_id", F.lit(run.load_id)))
    clean = staged.where(~F.col("conflict")).drop("conflict")
    if ranks is None:
        net = latest_per_key(clean, keys)
    elif single:
        net = clean.drop("batch_rank")
    else:
        net = latest_per_key_ranked(clean.drop(*BATCH_ORDER), keys).join(F.broadcast(ranks), "batch_rank").drop("batch_rank")
    net = net.withColumn("ingested_at", F.lit(run.day))
    table = run.table
    record_change(spark, run.warehouse, spec, run.load_id, _months(seen) if spec.partition_by else [None])
    if not table.exists():
        table.create(net, silver_schema(spec, net))
    else:
        net = _align(table, net, run.evolve, run.staging)
        # The month is derived from a key column, so a matched target row lies in the
        # same month as its source row: only the batch's months need rewriting.
        target = table.read(months=_months(seen) if table.month_col else None, with_hidden=True)
        table.overwrite_months(upsert(target, net, keys, null_safe=True, version=BATCH_ORDER), f"{run.staging}/merge")
    history_table(spark, run.warehouse, spec).append(clean.drop("batch_rank").withColumns({"ingested_at": F.lit(run.day), "load_id": F.lit(run.load_id)}))


def _insert_new_rows(run: _Run, mapped: DataFrame, seen: Observation) -> None:
    """Sources without keys: insert the distinct mapped rows not yet in the table."""
    rows = mapped.distinct().withColumn("ingested_at", F.lit(run.day))
    rows.write.mode("overwrite").parquet(f"{run.staging}/rows")
    rows = run.spark.read.parquet(f"{run.staging}/rows")
    table = run.table
    record_change(run.spark, run.warehouse, run.spec, run.load_id, _months(seen) if run.spec.partition_by else [None])
    if not table.exists():
        table.create(rows, silver_schema(run.spec, rows))
    else:
        rows = _align(table, rows, run.evolve, run.staging)
        target = table.read(months=_months(seen)) if table.month_col else table.read()
        table.overwrite_months(insert_missing(target, rows, run.spec.targets), f"{run.staging}/merge")


def merge_into(table: ParquetTable, source: DataFrame, keys: list[str], staging: str, null_safe: bool = True) -> None:
    """MERGE a prepared batch into a month-partitioned table: matched rows take every
    source value, unmatched source rows are inserted, nothing is deleted.

    Fails before writing, leaving the table unchanged, when two source rows share a key.
    Only the months of the batch are read and rewritten, which is valid when the month
    comes from a key column (a matched row cannot change month).
    """
    check_unique_keys(source, keys)
    if not table.exists():
        table.create(source)
        return
    months = table.touched_months(source) if table.month_col else None
    target = table.read(months=months, with_hidden=True)
    source = source.withColumns({f.name: F.lit(None).cast(f.dataType) for f in table.hidden if f.name not in source.columns})
    table.overwrite_months(upsert(target, source.select(*target.columns), keys, null_safe=null_safe), staging)


def _months(seen: Observation) -> list[str | None]:
    got = seen.get
    return list(got.get("months") or []) + ([None] if got.get("no_month") else [])


def _align(table: ParquetTable, rows: DataFrame, evolve: bool, staging: str) -> DataFrame:
    """Fit a batch to the table's columns; added columns need ``evolve`` and go last."""
    table.check_columns(rows, evolve=evolve)
    have = [*table.schema.names, *table.hidden.names]
    added = [f for f in rows.schema.fields if f.name not in have]
    if added:
        table.evolve(T.StructType(list(table.schema.fields) + added), f"{staging}/evolve")
    for f in table.schema.fields:
        if f.name not in rows.columns:
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    return rows.select(*table.schema.names, *table.hidden.names)
