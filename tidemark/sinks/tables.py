"""Month-partitioned Parquet tables on shared storage.

A table is a folder of Parquet files, partitioned by the calendar month of a timestamp
column into ``<column>_month=yyyy-MM`` folders, plus a small ``_table.json`` with the
declared schema. The month column is physical only: reads return the declared columns.
So are ``hidden`` columns, which hold what a writer needs to know about a row, such as the
batch it came from; a read returns them on request.

Writes never replace data in place from a frame that may read the same table: the new
rows are first written to a staging folder, then the touched month partitions are
replaced from it with dynamic partition overwrite. Other months' files are not touched.
A failed overwrite can be replayed from the staged rows. One writer per table is
assumed; replacing several months is not atomic across months.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import month_text
from tidemark.sinks import storage

META_FILE = "_table.json"

# Random ids, which hardly compress, and text that differs by a suffix take about half the
# room they take with Spark's default codec.
COMPRESSION = "zstd"


class SchemaChangeError(ValueError):
    """A write would change a table's columns without schema evolution being requested."""


class ParquetTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, partition_by: str | None = None, hidden: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._partition_by = partition_by
        self.hidden = hidden or T.StructType([])
        if self.exists():
            meta = json.loads(storage.read_text(spark, f"{self.path}/{META_FILE}"))
            self._schema = T.StructType.fromJson(meta["schema"])
            self._partition_by = meta.get("partition_by")
            self.hidden = T.StructType.fromJson(meta["hidden"]) if "hidden" in meta else T.StructType([])

    # -- layout -----------------------------------------------------------------------
    @property
    def schema(self) -> T.StructType:
        if self._schema is None:
            raise ValueError(f"table {self.path} does not exist and has no declared schema")
        return self._schema

    @property
    def partition_by(self) -> str | None:
        return self._partition_by

    @property
    def month_col(self) -> str | None:
        return f"{self._partition_by}_month" if self._partition_by else None

    def _physical_schema(self) -> T.StructType:
        fields = [*self.schema.fields, *self.hidden.fields]
        if self.month_col:
            fields.append(T.StructField(self.month_col, T.StringType(), True))
        return T.StructType(fields)

    def _visible(self, df: DataFrame) -> T.StructType:
        return T.StructType([f for f in df.schema.fields if f.name != self.month_col and f.name not in self.hidden.names])

    def exists(self) -> bool:
        return storage.exists(self.spark, f"{self.path}/{META_FILE}")

    # -- reads ------------------------------------------------------------------------
    def read(self, months: Iterable[str | None] | None = None, with_month: bool = False, with_hidden: bool = False) -> DataFrame:
        """The table's rows; ``months`` limits the read to those partitions (pruned at listing)."""
        df = self.spark.read.schema(self._physical_schema()).parquet(self.path)
        if months is not None:
            if not self.month_col:
                raise ValueError(f"table {self.path} is not partitioned")
            df = df.where(_in_months(F.col(self.month_col), months))
        if self.month_col and not with_month:
            df = df.drop(self.month_col)
        return df if with_hidden else df.drop(*self.hidden.names)

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The rows of ``df`` whose ``keys`` (never NULL) no row of the table has; all before it exists."""
        return df.join(self.read().select(*keys), list(keys), "left_anti") if self.exists() else df

    def row_count(self) -> int:
        return self.read().count()

    # -- writes -----------------------------------------------------------------------
    def _with_month(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in self.hidden if f.name not in df.columns})
        df = df.select(*[F.col(f"`{f.name}`") for f in [*self.schema, *self.hidden]])
        if self.month_col:
            df = df.withColumn(self.month_col, month_text(self._partition_by))
        return df

    def _write(self, df: DataFrame, path: str, mode: str, dynamic: bool = False, balanced: bool = False) -> None:
        if self.month_col and not balanced and self.spark.conf.get("spark.sql.adaptive.enabled", "true") == "true":
            # Rebalance on the month so each partition gets well-sized files and a large
            # month is split across tasks. Only adaptive execution splits; without it the
            # hint would put each month in one task, so the rows are written as they are.
            df = df.hint("rebalance", self.month_col)
        w = df.write.mode(mode).option("compression", COMPRESSION)
        # Set either way: a session's own default must not leave old months behind.
        w = w.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        if self.month_col:
            w = w.partitionBy(self.month_col)
        w.parquet(path)

    def _write_meta(self) -> None:
        meta = {"schema": json.loads(self.schema.json()), "partition_by": self._partition_by}
        if self.hidden.fields:
            meta["hidden"] = json.loads(self.hidden.json())
        storage.write_text(self.spark, f"{self.path}/{META_FILE}", json.dumps(meta))

    def check_columns(self, df: DataFrame, evolve: bool = False) -> DataFrame:
        """Align a frame to the table; added columns are an error unless ``evolve``."""
        have = [f.name for f in self.schema.fields]
        added = [c for c in df.columns if c not in have and c not in self.hidden.names]
        missing = [c for c in have if c not in df.columns]
        if added and not evolve:
            raise SchemaChangeError(f"columns {added} are not in table {self.path}; request schema evolution to add them")
        if missing and not evolve:
            raise SchemaChangeError(f"columns {missing} of table {self.path} are missing from the batch")
        return df

    def create(self, df: DataFrame, schema: T.StructType | None = None) -> bool:
        """Create the table holding ``df``'s rows; do nothing when it already exists.

        ``schema`` declares the table's columns (all nullable); by default the frame's.
        """
        if self.exists():
            return False
        if schema is not None:
            self._schema = schema
        elif self._schema is None:
            self._schema = self._visible(df)
        self._write(self._with_month(df), self.path, "overwrite")
        self._write_meta()
        return True

    def touched_months(self, df: DataFrame) -> list[str | None]:
        """The partitions a frame's rows fall into; one value per month, so it stays small."""
        return [r[0] for r in df.select(month_text(self._partition_by)).distinct().collect()]

    def overwrite_months(self, rows: DataFrame, staging: str, months: Sequence[str | None] | None = None) -> None:
        """Replace the partitions present in ``rows`` (or all data when unpartitioned).

        ``rows`` must hold the complete new content of each partition it touches.
        """
        self._write(self._with_month(rows), staging, "overwrite")
        staged = self.spark.read.schema(self._physical_schema()).parquet(staging)
        if self.month_col:
            # The staged files are well sized already, so they are copied without a shuffle.
            self._write(staged, self.path, "overwrite", dynamic=True, balanced=True)
        else:
            self._write(staged, self.path, "overwrite")
            self._write_meta()
        storage.remove_own(self.spark, staging)

    def evolve(self, new_schema: T.StructType, staging: str) -> None:
        """Adopt a wider schema. Parquet files without a new column read it as NULL, so
        only the declared schema changes; no data file is rewritten."""
        have = {f.name for f in self.schema.fields}
        removed = [f.name for f in self.schema.fields if f.name not in {g.name for g in new_schema.fields}]
        if removed:
            raise SchemaChangeError(f"evolution can only add columns; {removed} would be dropped")
        if [f.name for f in new_schema.fields if f.name in have] != [f.name for f in self.schema.fields]:
            raise SchemaChangeError("evolution must keep existing columns in their order")
        self._schema = new_schema
        self._write_meta()

    def replace(self, df: DataFrame, staging: str | None = None) -> None:
        """Replace the whole table, rows and schema.

        When ``df`` may read this table itself, pass a ``staging`` folder: the rows are
        written there first, so the overwrite never deletes its own input.
        """
        self._schema = self._visible(df)
        src = self._with_month(df)
        if staging is not None:
            self._write(src, staging, "overwrite")
            src = self.spark.read.schema(self._physical_schema()).parquet(staging)
        self._write(src, self.path, "overwrite", balanced=staging is not None)
        self._write_meta()
        if staging is not None:
            storage.remove_own(self.spark, staging)

    def append(self, df: DataFrame) -> None:
        """Add rows. Columns that the table lacks are added to it; none is ever dropped."""
        schema = df.schema if self._schema is None else self._schema
        added = [f for f in df.schema.fields if f.name not in schema.names and f.name != self.month_col]
        self._schema = T.StructType([*schema.fields, *(T.StructField(f.name, f.dataType, True) for f in added)])
        # The schema goes first: rows written without it would be invisible after a crash.
        if added or not self.exists():
            self._write_meta()
        self._write(self._with_month(df), self.path, "append")


def _in_months(col, months: Iterable[str | None]):
    months = list(months)
    named = [m for m in months if m is not None]
    cond = col.isin(*named) if named else F.lit(False)
    if any(m is None for m in months):
        cond = cond | col.isNull()
    return cond
