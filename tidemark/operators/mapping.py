"""Column mapping, load stamps and declared types (the conform step of a Silver load)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_columns(df: DataFrame, mappings: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename raw columns in mapping order; unmapped columns are dropped.

    ``keep`` names extra columns carried through unchanged (such as the landed file).
    A mapped column missing from the frame is an error, never a column of NULLs.
    """
    missing = [s for _, s in mappings if s not in df.columns]
    if missing:
        raise ValueError(f"mapped columns {missing} are missing from the input")
    return df.select(*[F.col(f"`{s}`").alias(t) for t, s in mappings], *[F.col(k) for k in keep])


def resolve_processing_date(processing_date: str | None) -> str:
    """The load date as 'yyyy-MM-dd'; None or '' means today (UTC) on the driver's clock."""
    if not processing_date:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    dt.date.fromisoformat(processing_date)
    if len(processing_date) != 10:
        raise ValueError(f"processing_date must be yyyy-MM-dd, got {processing_date!r}")
    return processing_date


def stamp_ingested_at(df: DataFrame, processing_date: str | None) -> DataFrame:
    """Add ``ingested_at``, the load date as text, constant for the whole run."""
    return df.withColumn("ingested_at", F.lit(resolve_processing_date(processing_date)))


def cast_declared(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Strict casts to the declared types; a value that does not fit raises (ANSI casts)."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def enforce_types(df: DataFrame, types: Mapping[str, T.DataType], flag: str = "quarantined") -> DataFrame:
    """Lenient casts to the declared types with a flag for rows that do not fit.

    A non-NULL value whose cast gives NULL does not fit; a NULL value always fits. The
    flagged rows keep their place so they can be written to a side table.
    """
    casts = [_lenient_cast(df, c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    return df.select(*casts, does_not_fit(df, types).alias(flag))


def _lenient_cast(df: DataFrame, c: str, to: T.DataType) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, T.StringType) and not isinstance(to, T.StringType):
        col = F.trim(col)
    return col.try_cast(to)


def does_not_fit(df: DataFrame, types: Mapping[str, T.DataType]) -> Column:
    """True when some non-NULL value of the row fails its declared cast."""
    bad = F.lit(False)
    for c, to in types.items():
        if c in df.columns:
            bad = bad | (F.col(f"`{c}`").isNotNull() & _lenient_cast(df, c, to).isNull())
    return bad


def sql_over(spark, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames named in it as ``{name}``.

    Each call binds its own frames, so concurrent loads in one session never share a
    view name.
    """
    return spark.sql(query, **frames)
