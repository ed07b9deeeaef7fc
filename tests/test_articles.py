"""News files of every shape, compared with a plain walk over them."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import parse_instant
from tidemark.jobs.articles import COLUMNS, news_silver_ingest


def walk(files):
    """Current articles and rejected lines by reading one file after the other."""
    table, rejected = {}, set()

    def envelope(text):
        try:
            found = json.loads(text)
        except ValueError:
            return None
        return found if isinstance(found, dict) else None

    for landed_at, path, body in sorted(files):
        whole = envelope(body)
        for line in [body] if whole else [x for x in body.split("\n") if x.strip()]:
            found = envelope(line)
            if found is None:
                rejected.add((path, line))
            for article in (found or {}).get("articles") or []:
                if article.get("url") is not None:
                    text = article.get("publishedAt")
                    try:
                        at = dt.datetime.fromisoformat(text)
                        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else None
                    except (TypeError, ValueError):
                        at = None
                    table[article["url"]] = (*[article.get(c) for c in COLUMNS[:4]], (article.get("source") or {}).get("name"), at, path)
    return table, rejected


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_articles_equal_a_walk_over_the_files(spark, request, folder):
    folder = request.getfixturevalue(folder)
    files = spark.read.parquet(os.path.join(folder, "news_files.parquet"))
    expected, _ = walk({(r.landed_at, r.path, r.body) for r in files.collect()})
    assert {r.url: tuple(r) for r in news_silver_ingest(spark, folder).collect()} == expected


# Files made up for the test, some broken on purpose.
ONE = {"status": "ok", "more": 1, "articles": [{"url": "u1", "title": "old"}, {"url": "u1", "title": "new", "author": "x"}, {"url": None, "title": "none"}]}
FILES = [
    (dt.datetime(2024, 1, 2), "b", json.dumps({"articles": [{"url": "u1", "title": None, "source": {"name": "s"}, "publishedAt": "2024-01-01T01:30:00.5+02:00"}]}, indent=1)),
    (dt.datetime(2024, 1, 1), "a", json.dumps(ONE) + '\n[1]\n\n{"status": "error"}\n{"articles": [{"url": "u2", "title": "t"}]}\n{"articles": [{"ur'),
    (dt.datetime(2024, 1, 3), "c", ""),
]


def test_times_need_a_zone(spark):
    times = {"2024-03-01T10:00:00Z": 10, "2024-03-01T10:00:00-0130": 11.5, "2024-03-01T10:00+01": 9, "2024-03-01T10:00:00": None, "2024-13-01T10:00:00Z": None, "soon": None}
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", parse_instant(F.col("t")).alias("at")).collect()
    assert {r.t: r.at and r.at.hour + r.at.minute / 60 for r in rows} == times
