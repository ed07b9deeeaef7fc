"""Resolving a run of Bronze batches into the rows an ordered series of upserts would leave.

A batch is the set of rows of one landed file (or any grouping given by ``batch_cols``);
batches apply in the order of ``batch_cols``. Loading batch by batch is what the
business rules describe, but it would mean one table rewrite per file. The functions
here compute the same end state declaratively, in two pre-aggregated shuffles:

1. per (key, batch): the batch's single distinct row for the key, or a conflict when the
   batch holds several distinct rows for it;
2. per key: the row of the latest batch that loaded it without conflict, picked by a
   numeric batch rank (or by the batch columns themselves when there are too many
   batches to broadcast their ranks).

Both steps are plain aggregations with map-side combining, so a key or batch holding a
large share of the rows is reduced before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ORDER = ("landed_at", "landed_file")


def per_batch_rows(
    mapped: DataFrame,
    keys: Sequence[str],
    batch_cols: Sequence[str] = BATCH_ORDER,
    order_within_batch: str | None = None,
) -> DataFrame:
    """One row per (key, batch) with a ``conflict`` flag and the batch's row for the key.

    Rows are compared whole with NULLs equal, so exact copies never conflict. The test
    is exact and column-wise: a (key, batch) holds one distinct row exactly when every
    value column has min = max and is either always or never NULL, so the aggregation
    keeps fixed-width buffers (hash aggregation with map-side combining) for fixed-width
    columns. When ``order_within_batch`` names a position column, the last row of the
    batch wins instead and no key conflicts.
    """
    values = [c for c in mapped.columns if c not in keys and c not in batch_cols and c != order_within_batch]
    group = mapped.groupBy(*keys, *batch_cols)
    if order_within_batch is not None:
        agg = group.agg(*[F.max_by(F.col(f"`{c}`"), F.col(order_within_batch)).alias(c) for c in values])
        return agg.select(*keys, *batch_cols, F.lit(False).alias("conflict"), *values)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(values):
        col = F.col(f"`{c}`")
        aggs += [F.min(col).alias(f"_lo{i}"), F.max(col).alias(f"_hi{i}"), F.count(col).alias(f"_nn{i}")]
    agg = group.agg(*aggs)
    conflict = F.lit(False)
    for i in range(len(values)):
        lo, hi, nn = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_nn{i}")
        conflict = conflict | ((nn > 0) & (nn < F.col("_n"))) | ~lo.eqNullSafe(hi)
    return agg.select(*keys, *batch_cols, conflict.alias("conflict"), *[F.col(f"_lo{i}").alias(c) for i, c in enumerate(values)])


def rank_batches(batches: DataFrame, order_cols: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """Distinct batches with ``batch_rank``, a long that increases in batch order.

    The ranks come from a distributed sort; they are not stable across recomputation,
    so write the result before using it.
    """
    return batches.select(*order_cols).distinct().orderBy(*order_cols).withColumn("batch_rank", F.monotonically_increasing_id())


def latest_per_key_ranked(rows: DataFrame, keys: Sequence[str], rank_col: str = "batch_rank") -> DataFrame:
    """For each key, the row with the greatest ``rank_col`` (NULL keys group together).

    Each column is taken with ``max_by(column, rank)``; ranks are unique per key, so the
    columns come from the same row, and fixed-width columns aggregate by hashing.
    """
    rest = [c for c in rows.columns if c not in keys and c != rank_col]
    rank = F.col(rank_col)
    return rows.groupBy(*keys).agg(*[F.max_by(F.col(f"`{c}`"), rank).alias(c) for c in rest], F.max(rank).alias(rank_col))


def conflict_rows(mapped: DataFrame, per_batch: DataFrame, keys: Sequence[str], batch_cols: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """The distinct mapped rows of every (key, batch) that conflicts: the rows to quarantine.

    The conflict list is usually tiny; adaptive execution turns the semi join into a
    broadcast when its measured size allows.
    """
    bad = per_batch.where("conflict").select(*keys, *batch_cols)
    cond = None
    for c in [*keys, *batch_cols]:
        e = mapped[c].eqNullSafe(bad[c])
        cond = e if cond is None else cond & e
    return mapped.join(bad, cond, "left_semi").distinct()


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """For each key, the row whose ``order_cols`` are greatest (NULL keys group together)."""
    rest = [c for c in rows.columns if c not in keys]
    payload = F.struct(*[F.col(f"`{c}`") for c in rest])
    order = F.struct(*[F.col(c) for c in order_cols])
    return rows.groupBy(*keys).agg(F.max_by(payload, order).alias("_r")).select(*keys, *[F.col(f"_r.`{c}`").alias(c) for c in rest])


def key_load_history_ranked(clean: DataFrame, keys: Sequence[str], ranks: DataFrame) -> DataFrame:
    """Keys loaded by two or more batches: how many, first and last file, and whether values changed.

    ``clean`` holds one row per (key, batch) with the batch columns; ``ranks`` numbers the
    batches (see ``batch_ranks``) and is broadcast. The aggregation keeps fixed-width
    buffers: first and last batch as min and max rank, and the change test column-wise.
    """
    by_batch = clean["landed_at"].eqNullSafe(ranks["landed_at"]) & clean["landed_file"].eqNullSafe(ranks["landed_file"])
    ranked = clean.join(F.broadcast(ranks), by_batch).select(
        *[clean[c] for c in clean.columns if c not in BATCH_ORDER], ranks["batch_rank"]
    )
    values = [c for c in ranked.columns if c not in keys and c != "batch_rank"]
    aggs = [F.count(F.lit(1)).alias("loads"), F.min("batch_rank").alias("_first"), F.max("batch_rank").alias("_last")]
    changed = F.lit(False)
    for i, c in enumerate(values):
        col = F.col(f"`{c}`")
        aggs += [F.min(col).alias(f"_lo{i}"), F.max(col).alias(f"_hi{i}"), F.count(col).alias(f"_nn{i}")]
        lo, hi, nn = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_nn{i}")
        changed = changed | ((nn > 0) & (nn < F.col("loads"))) | ~lo.eqNullSafe(hi)
    per_key = ranked.groupBy(*keys).agg(*aggs).where(F.col("loads") >= 2).select(*keys, "loads", "_first", "_last", changed.alias("changed"))
    first = F.broadcast(ranks.select(F.col("batch_rank").alias("_first"), F.col("landed_file").alias("first_file")))
    last = F.broadcast(ranks.select(F.col("batch_rank").alias("_last"), F.col("landed_file").alias("last_file")))
    return per_key.join(first, "_first").join(last, "_last").select(*keys, "loads", "first_file", "last_file", "changed")


def key_load_history(clean: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = BATCH_ORDER, file_col: str = "landed_file") -> DataFrame:
    """Keys loaded by two or more batches: how many, first and last file, and whether values changed.

    Orders batches by their columns directly (sort aggregation); ``key_load_history_ranked``
    is the hash-aggregated form for a bounded number of batches."""
    values = [c for c in clean.columns if c not in keys and c not in order_cols and c != "conflict"]
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        clean.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min_by(F.col(file_col), order).alias("first_file"),
            F.max_by(F.col(file_col), order).alias("last_file"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .where(F.col("loads") >= 2)
        .select(*keys, "loads", "first_file", "last_file", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"))
    )


# Short batch lists are ranked on the driver; this bounds what is collected.
SMALL_BATCH_LIST = 1_000

# Batch ranks are broadcast to every task only up to this many batches (files) per run;
# beyond it the latest row is picked by the batch columns themselves.
MAX_BROADCAST_BATCHES = 500_000


def batch_ranks(spark: SparkSession, batches: DataFrame, batch_list=None, rank_path: str | None = None) -> DataFrame | None:
    """(landed_at, landed_file, batch_rank) for a run's batches, rank increasing in batch order.

    A short ``batch_list`` is ranked on the driver; otherwise the ranks come from a
    distributed sort written to ``rank_path``. Returns None when there are more batches
    than ``MAX_BROADCAST_BATCHES``, so the ranks cannot be broadcast.
    """
    schema = "landed_at timestamp_ntz, landed_file string, batch_rank long"
    if batch_list is not None:
        order = sorted(batch_list, key=lambda b: (b[0] is not None, b[0] or dt.datetime.min, b[1] is not None, b[1] or ""))
        return spark.createDataFrame([(*b, i) for i, b in enumerate(order)], schema)
    rank_batches(batches, BATCH_ORDER).write.mode("overwrite").parquet(rank_path)
    ranks = spark.read.parquet(rank_path)
    if ranks.limit(MAX_BROADCAST_BATCHES + 1).count() > MAX_BROADCAST_BATCHES:
        return None
    return ranks


def latest_rows(clean: DataFrame, keys: Sequence[str], ranks: DataFrame | None) -> DataFrame:
    """Per key, the row of the latest batch, with its batch columns.

    ``ranks`` numbers the batches (see ``batch_ranks``) and is broadcast; without it the
    batch columns order the rows directly.
    """
    if ranks is None:
        return latest_per_key(clean, keys)
    by_batch = clean["landed_at"].eqNullSafe(ranks["landed_at"]) & clean["landed_file"].eqNullSafe(ranks["landed_file"])
    ranked = clean.join(F.broadcast(ranks), by_batch).select(*[clean[c] for c in clean.columns if c not in BATCH_ORDER], ranks["batch_rank"])
    return latest_per_key_ranked(ranked, keys).join(F.broadcast(ranks), "batch_rank").drop("batch_rank")
