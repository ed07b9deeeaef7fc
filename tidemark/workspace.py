"""Where jobs keep their tables.

Tables live under a shared folder that every executor can reach. The folder comes from
the session: ``spark.tidemark.warehouse`` when set, else a ``tidemark`` folder inside the
cluster's ``spark.checkpoint.dir``. A session with neither is only accepted in local
mode, where a private temporary folder is created for it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tidemark.warehouse"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's tables and checkpoints."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if not checkpoint:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or spark.tidemark.warehouse to a folder shared by all executors"
            )
        checkpoint = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/") + "/tidemark"


@dataclass(frozen=True)
class Warehouse:
    """A root folder holding Silver tables, their load history, quarantine, audit and alerts."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    @property
    def audit(self) -> str:
        return f"{self.root}/_ops/audit_events"

    @property
    def alerts(self) -> str:
        return f"{self.root}/_ops/alerts"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/_quarantine/{name.replace('.', '/')}"

    def history(self, name: str) -> str:
        return f"{self.root}/_history/{name.replace('.', '/')}"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name.replace('.', '/')}/{uuid.uuid4().hex}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def session_warehouse(spark: SparkSession, raw_root: str) -> Warehouse:
    """The warehouse that all jobs of this session share for one set of raw tables.

    Loads into it are incremental, so a second job over the same raw tables finds its
    Silver tables current and only reads them.
    """
    key = hashlib.sha1(raw_root.encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return Warehouse(f"{shared_root(spark)}/sessions/{app}/{key}")


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse for a run that must start without any table."""
    return Warehouse(f"{shared_root(spark)}/runs/{uuid.uuid4().hex}")
