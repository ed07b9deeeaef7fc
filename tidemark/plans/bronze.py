"""Reports over Bronze storage: what is landed, what is missing, and what each file holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import file_month, month_text
from tidemark.operators.mapping import map_columns


def usable_files(listing: DataFrame) -> DataFrame:
    """Listed files that count as landed data: not a _SUCCESS marker and not empty."""
    name = F.element_at(F.split("path", "/"), -1)
    return listing.where((name != "_SUCCESS") & (F.col("length") > 0))


def pending_inputs(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows with no usable listed path starting with their ``dest_dir``.

    "starts with" is answered with equi-joins only: each listed path contributes its
    prefix at every distinct ``dest_dir`` length (a handful, bounded by the manifest),
    and those prefixes are anti-joined with the manifest.
    """
    lengths = sorted(r[0] for r in manifest.select(F.length("dest_dir")).distinct().collect() if r[0] is not None)
    rows = manifest.select("source_id", "month", "url", "dest_dir").distinct()
    if not lengths:
        return rows
    prefixes = usable_files(listing).select(
        F.explode(F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths]))).alias("prefix")
    ).distinct()
    return rows.join(prefixes, rows["dest_dir"] == prefixes["prefix"], "left_anti")


def files_without_rows(listing: DataFrame, landed: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Listed Parquet files under the trip prefixes that no landed row names."""
    under = F.lit(False)
    for p in prefixes:
        under = under | F.col("path").startswith(p)
    candidates = listing.where(F.col("path").endswith(".parquet") & under)
    named = landed.select(F.col("landed_file").alias("path")).distinct()
    return candidates.join(named, "path", "left_anti").select("path", "length", "modified_at")


def file_profile(raw: DataFrame, service: str, pickup: str) -> DataFrame:
    """Per landed file: rows, distinct rows, rows outside the path's month, pickup range."""
    pm = month_text(pickup)
    fm = file_month("landed_file")
    per_file = raw.groupBy("landed_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pm < fm).alias("late_rows"),
        F.count_if(pm > fm).alias("early_rows"),
        F.min(pickup).alias("min_pickup"),
        F.max(pickup).alias("max_pickup"),
    )
    distinct = raw.distinct().groupBy("landed_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.join(distinct, "landed_file").select(
        "landed_file", F.lit(service).alias("service"), "landed_at", "rows", "distinct_rows",
        "late_rows", "early_rows", "min_pickup", "max_pickup",
    )


def key_conflicts(raw: DataFrame, mappings, keys: Sequence[str]) -> DataFrame:
    """Keys that two or more distinct mapped rows share inside one landed file."""
    mapped = map_columns(raw, mappings, keep=["landed_file"]).distinct()
    return (
        mapped.groupBy("landed_file", *keys)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )
