"""News reports over flattened articles and raw envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import duration_seconds, month_text, parse_utc_instant
from tidemark.operators.news import element_count
from tidemark.operators.quality import expect_column_type, expect_not_null, expect_row_count_between, validate


def latest_articles(flat: DataFrame) -> DataFrame:
    """One row per url: the version from the latest fetch (then envelope, then position) and sightings."""
    order = F.struct("fetched_at", "envelope_id", "pos")
    current = F.struct("title", "author", "source_name", "publishedAt")
    return (
        flat.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.max_by(current, order).alias("_c"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count(F.lit(1)).alias("times_seen"),
        )
        .select("url", "_c.title", "_c.author", "_c.source_name", "_c.publishedAt", "first_fetched_at", "last_fetched_at", "times_seen")
    )


def articles_per_source_day(flat: DataFrame) -> DataFrame:
    day = F.to_date(parse_utc_instant("publishedAt"))
    return flat.groupBy("source_name", day.alias("day")).agg(
        F.count_distinct("url").alias("articles"), F.count(F.lit(1)).alias("rows")
    )


def top_authors(flat: DataFrame, top: int = 20) -> DataFrame:
    """Authors with the most distinct article urls; ties by author in binary order."""
    per = (
        flat.where(F.col("author").isNotNull() & F.col("url").isNotNull())
        .groupBy("author")
        .agg(F.count_distinct("url").alias("articles"))
    )
    best = per.orderBy(F.col("articles").desc(), F.col("author").asc()).limit(top)
    w = Window.orderBy(F.col("articles").desc(), F.col("author").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "author", "articles")


def fetch_health(envelopes: DataFrame) -> DataFrame:
    size = F.size(F.coalesce("articles", F.array()))
    return envelopes.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("status") != "ok").alias("error_envelopes"),
        F.count_if((F.col("status") == "ok") & (size == 0)).alias("empty_envelopes"),
        F.sum(size).cast("long").alias("articles"),
        F.sum("totalResults").alias("claimed"),
    )


def distinct_urls_approx(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct urls per source and fetch month (HyperLogLog++)."""
    return flat.groupBy("source_name", month_text("fetched_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("url", rsd).alias("urls_approx")
    )


def title_issues(flat: DataFrame) -> DataFrame:
    t = F.col("title")
    return flat.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_titles"),
        F.count_if(t == "").alias("empty_titles"),
        F.count_if(t == "[Removed]").alias("removed_titles"),
        F.count_if((t != "") & (t != F.trim(t))).alias("padded_titles"),
    )


def publish_lag(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Seconds from publication to first fetch, per source: approximate median and 90th percentile."""
    lag = latest.select("source_name", parse_utc_instant("publishedAt").alias("published_at"), "first_fetched_at")
    lag = lag.where(F.col("published_at").isNotNull()).select(
        "source_name", duration_seconds("published_at", "first_fetched_at").alias("lag")
    )
    return lag.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("articles"), F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("_q")
    ).select("source_name", "articles", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"))


def multiply_row_count(envelopes: DataFrame, n: int) -> DataFrame:
    """The rows a multiply run writes: elements * n, or 0 when n <= 0."""
    return element_count(envelopes).select(
        "elements", F.lit(n).cast("long").alias("n"), (F.col("elements") * max(n, 0)).cast("long").alias("rows_written")
    )


# Flattened articles must carry a source name and a title before Gold.
SOURCE_SUITE = (
    expect_not_null("source_name"),
    expect_not_null("title"),
    expect_row_count_between(1),
    expect_column_type("source_name", "string"),
)


def source_quality_report(flat: DataFrame) -> DataFrame:
    return validate(flat, SOURCE_SUITE)
