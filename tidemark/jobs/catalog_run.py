"""The catalog run: validate the catalog, then land and load every source in order.

The whole catalog is checked before anything is landed or loaded. Each source then lands its
pending inputs and loads into Silver, its raw table first and the landed files as later
batches. The first failure, a download's included, stops the run: earlier loads stay and later
sources are reported SKIPPED. Adding a source needs only a catalog row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import DEFAULT_CATALOG, load_catalog, validate_catalog
from tidemark.jobs.bronze import SITE_TEMPLATE, download_site, land_pending, raw_columns
from tidemark.jobs.silver import ingest, oplog, silver_table
from tidemark.jobs.trips import LANDED_TABLES, landed_rows, load_new_files
from tidemark.operators.mapping import resolve_processing_date
from tidemark.plans.bronze import pending_inputs
from tidemark.sources import landing
from tidemark.sources.raw import raw_path, read_bronze_listing, read_manifest
from tidemark.workspace import Warehouse, fresh_warehouse

SUMMARY_SCHEMA = "source_id string, target_table string, status string, rows_read bigint, rows_in_table bigint"


def run_catalog(
    spark: SparkSession,
    catalog: DataFrame,
    manifest: DataFrame,
    listing: DataFrame,
    raw_root: str,
    warehouse: Warehouse,
    bronze_root: str,
    template: str = landing.TRIP_URL_TEMPLATE,
    processing_date: str | None = None,
    site: DataFrame | None = None,
    order: Sequence[str] = tuple(s.source_id for s in DEFAULT_CATALOG),
) -> DataFrame:
    """Run every catalog source; one summary row per source.

    Sources run in the given ``order``, others after them by their id. ``site`` stands in for
    the web (see ``landing.land``). A source without a raw table has only its landed files.
    """
    places = {source: i for i, source in enumerate(order)}
    specs = sorted(load_catalog(catalog), key=lambda s: (places.get(s.source_id, len(places)), s.source_id))
    validate_catalog(specs, raw_columns(spark, raw_root, specs))
    ops, day = oplog(spark, warehouse), resolve_processing_date(processing_date)

    summary = []
    failed = False
    for spec in specs:
        if failed:
            summary.append((spec.source_id, spec.target_table, "SKIPPED", None, None))
            continue
        try:
            land_pending(spark, pending_inputs(manifest.where(F.col("source_id") == spec.source_id), listing), warehouse, bronze_root, template, site)
            rows_read = 0
            if spec.source_id in LANDED_TABLES:
                rows_read = ingest(spark, spec, landed_rows(spark, raw_root, spec), warehouse, processing_date, last_row_wins=spec.last_row_wins).rows_read
            landed = load_new_files(spark, bronze_root, spec, warehouse, processing_date, landed_together=True)
            rows_read += landed.rows_read if landed else 0
            table = silver_table(spark, warehouse, spec)
            summary.append((spec.source_id, spec.target_table, "SUCCESS", rows_read, table.row_count() if table.exists() else 0))
        except Exception as error:
            failed = True
            # Loads audit their own failures; this also covers what fails before one starts.
            ops.record(f"{spec.source_id}_catalog_run", "FAILED", str(error), day)
            summary.append((spec.source_id, spec.target_table, "FAILED", None, None))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def catalog_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the folder's catalog over its raw tables and what the download site serves."""
    warehouse = fresh_warehouse(spark)
    catalog = spark.read.parquet(raw_path(raw_root, "catalog_sources"))
    return run_catalog(spark, catalog, read_manifest(spark, raw_root), read_bronze_listing(spark, raw_root), raw_root, warehouse, warehouse.root, SITE_TEMPLATE, site=download_site(spark, raw_root))
