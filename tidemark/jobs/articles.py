"""Landed news files to the Silver article table: one current row per article.

An article is named by its url. Files apply in the order in which they landed, so the table
holds what the latest file says of each article, wherever it says nothing too. The news suite
can gate the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.catalog import SourceSpec
from tidemark.functions import parse_instant
from tidemark.jobs.news import gate_news_table
from tidemark.jobs.silver import ROW_POSITION, ingest, silver_table
from tidemark.sinks import ParquetTable, storage
from tidemark.sources.raw import NEWS_RESPONSE_SCHEMA, raw_path
from tidemark.sources.text import json_objects
from tidemark.workspace import Warehouse, session_warehouse

COLUMNS = ("url", "author", "title", "description", "source_name", "published_at", "landed_path")
ARTICLES = SourceSpec(
    source_id="news_articles",
    source_path="bronze/news_raw/*/*/*/*.json",
    target_table="silver.articles",
    mappings=tuple((c, c) for c in COLUMNS),
    format="json",
    merge_keys=("url",),
)


def unreadable_lines(spark: SparkSession, warehouse: Warehouse) -> ParquetTable:
    """Lines of news files that are no envelope: ``path``, ``landed_at``, ``position``, ``line``."""
    return ParquetTable(spark, warehouse.quarantine(ARTICLES.target_table) + "/unreadable")


def articles_of(envelopes: DataFrame) -> DataFrame:
    """The articles with a url in ``envelopes`` (path, landed_at, position, object), typed.

    Absent fields are NULL and unknown ones are ignored; ROW_POSITION orders a file's articles.
    """
    parsed = envelopes.withColumn("envelope", F.from_json("object", NEWS_RESPONSE_SCHEMA))
    each = parsed.select("path", "landed_at", "position", F.posexplode("envelope.articles").alias("place", "article")).where("article.url IS NOT NULL")
    return each.select(
        *[F.col(f"article.{c}").alias(c) for c in ("url", "author", "title", "description")],
        F.col("article.source.name").alias("source_name"),
        parse_instant("article.publishedAt").alias("published_at"),
        F.col("path").alias("landed_path"),
        F.col("path").alias("landed_file"),
        "landed_at",
        # An envelope holds fewer than 2^31 articles.
        (F.shiftleft("position", 31) + F.col("place")).alias(ROW_POSITION),
    )


def load_articles(spark: SparkSession, files: DataFrame, warehouse: Warehouse, processing_date: str | None = None) -> ParquetTable:
    """Load the news ``files`` (path, landed_at, body) not loaded yet, audited as a Silver load.

    Lines that are no envelope go to a side table and stop nothing.
    """
    seen = ParquetTable(spark, f"{warehouse.root}/_loads/news_files")
    staging = warehouse.staging("news_files")
    json_objects(seen.missing(files, ["path", "landed_at"])).write.parquet(staging)
    found = spark.read.parquet(staging)
    side = unreadable_lines(spark, warehouse)
    rejected = found.where("rejected IS NOT NULL").select("path", "landed_at", "position", F.col("rejected").alias("line"))
    side.append(side.missing(rejected, ["path", "landed_at", "position"]))
    ingest(spark, ARTICLES, articles_of(found.where("object IS NOT NULL")), warehouse, processing_date, last_row_wins=True)
    seen.append(found.select("path", "landed_at").distinct())
    storage.remove_own(spark, staging)
    return silver_table(spark, warehouse, ARTICLES)


def gate_articles(spark: SparkSession, warehouse: Warehouse, enforce: bool = True) -> list[dict]:
    """The news suite on the article table as written; raises when a rule fails, unless told not to."""
    return gate_news_table(spark, warehouse, enforce=enforce, name=ARTICLES.target_table)


def news_silver_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load all landed news files; the current row of every article."""
    return load_articles(spark, spark.read.parquet(raw_path(raw_root, "news_files")), session_warehouse(spark, raw_root)).read().select(*COLUMNS)
