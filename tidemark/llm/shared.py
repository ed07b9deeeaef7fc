"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemark.workspace import shared_root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files, inside the session's shared folder."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read again.

    This cuts the lineage: a lost executor costs the tasks it was running, not the work
    before them, and later joins start from a plain scan whose skewed partitions Spark can
    split. The files stay until the shared folder's owner clears it, as the returned frame
    and what is built on it read them lazily.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem_uri(path: str) -> str:
    """``path`` as pyarrow's file systems take it: ``file:/x`` becomes ``file:///x``."""
    return re.sub(r"^file:/+", "file:///", path)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``max_bytes`` or one row."""
    start, held = 0, 0
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for row, size in enumerate(sizes):
        if row > start and held + size > max_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)
