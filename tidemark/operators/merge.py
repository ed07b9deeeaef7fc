"""Merging a prepared batch into a table's rows (the MERGE of a table format, as DataFrames)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyConflictError(ValueError):
    """Several source rows would update one target row."""


def _key_condition(left: str, right: str, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        lc, rc = F.col(f"{left}.`{k}`"), F.col(f"{right}.`{k}`")
        e = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = e if cond is None else cond & e
    return cond


def duplicate_source_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one source row (NULLs equal)."""
    return source.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    dups = duplicate_source_keys(source, keys).limit(5).collect()
    if dups:
        raise KeyConflictError(f"several source rows share merge keys, e.g. {[r.asDict() for r in dups]}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True, version: Sequence[str] = ()) -> DataFrame:
    """Rows after MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *.

    Matched target rows take every source value, NULLs included; unmatched source rows
    are inserted; other target rows stay; nothing is deleted. The source must hold each
    key once (see ``check_unique_keys``); then a single full outer join gives all three
    cases, and a target key held by several rows yields one updated row per target row.
    With ``null_safe`` False, keys compare with ``=`` and a NULL key never matches.

    ``version`` names columns that order the rows of a key: a matched target row of a later
    version stays as it is. A row without a version is older than any with one.
    """
    cols = source.columns
    t = target.select(*cols).alias("t")
    s = source.withColumn("_hit", F.lit(True)).alias("s")
    joined = t.join(s, _key_condition("t", "s", keys, null_safe), "full_outer")
    hit = F.col("s._hit").isNotNull()
    if version:
        have, new = (F.struct(*[F.col(f"{side}.`{c}`") for c in version]) for side in "ts")
        hit = hit & (new >= have)
    return joined.select(*[F.when(hit, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in cols])


def match_on_keys(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Classify a merge: (kept target rows, updated rows, inserted source rows)."""
    t, s = target.alias("t"), source.alias("s")
    cond = _key_condition("t", "s", keys, null_safe)
    kept = t.join(s, cond, "left_anti")
    updated = t.select(*[F.col(f"t.`{k}`") for k in keys]).alias("t").join(s, cond, "inner").select("s.*")
    inserted = s.join(t, cond, "left_anti")
    return kept, updated, inserted


def insert_missing(target: DataFrame, source: DataFrame, compare: Sequence[str]) -> DataFrame:
    """Target rows plus the source rows not yet present, comparing ``compare`` with NULLs equal."""
    cols = target.columns
    new = source.alias("s").join(target.alias("t"), _key_condition("s", "t", compare, True), "left_anti")
    return target.select(*cols).unionByName(new.select(*cols))
