"""Declared schemas and readers for the raw inputs.

Every reader declares its schema instead of taking it from one file's footer: integer
columns are read at their widest width, so files that stored INT and files that stored
BIGINT load into one frame without losing rows, and a column missing from older files
reads as NULL. Skipping unreadable files is opt-in per read, never a session setting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import utc_wall_time

_S, _L, _I, _D, _NTZ = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


YELLOW_TRIP_FIELDS = _schema(
    ("VendorID", _L),
    ("tpep_pickup_datetime", _NTZ),
    ("tpep_dropoff_datetime", _NTZ),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("Airport_fee", _D),
    ("cbd_congestion_fee", _D),
)

HIRE_TRIP_FIELDS = _schema(
    ("hvfhs_license_num", _S),
    ("dispatching_base_num", _S),
    ("originating_base_num", _S),
    ("request_datetime", _NTZ),
    ("on_scene_datetime", _NTZ),
    ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("trip_miles", _D),
    ("trip_time", _L),
    ("base_passenger_fare", _D),
    ("tolls", _D),
    ("bcf", _D),
    ("sales_tax", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("tips", _D),
    ("driver_pay", _D),
    ("passenger_count", _L),
    ("shared_request_flag", _S),
)

# Columns a Bronze scan adds to each raw row: the file it came from and when it landed.
LANDING_FIELDS = _schema(("landed_file", _S), ("landed_at", _NTZ))

YELLOW_RAW_SCHEMA = T.StructType(YELLOW_TRIP_FIELDS.fields + LANDING_FIELDS.fields)
HIRE_RAW_SCHEMA = T.StructType(HIRE_TRIP_FIELDS.fields + LANDING_FIELDS.fields)

# The zone lookup CSV, read as text with a header.
ZONE_CSV_SCHEMA = _schema(("LocationID", _S), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

ARTICLE_SCHEMA = _schema(
    ("source", _schema(("id", _S), ("name", _S))),
    ("author", _S),
    ("title", _S),
    ("description", _S),
    ("url", _S),
    ("urlToImage", _S),
    ("publishedAt", _S),
    ("content", _S),
)

# A news API response as returned by the API.
NEWS_RESPONSE_SCHEMA = _schema(("status", _S), ("totalResults", _L), ("articles", T.ArrayType(ARTICLE_SCHEMA)))

# A landed news envelope: the response plus its landing id, path and fetch time.
NEWS_ENVELOPE_SCHEMA = _schema(
    ("envelope_id", _L),
    ("landed_path", _S),
    ("fetched_at", _NTZ),
    ("status", _S),
    ("totalResults", _L),
    ("articles", T.ArrayType(ARTICLE_SCHEMA)),
)

AUDIT_SCHEMA = _schema(
    ("seq", _L),
    ("job_id", _S),
    ("batch_date", T.DateType()),
    ("event_time", _NTZ),
    ("status", _S),
    ("details", _S),
)

BRONZE_LISTING_SCHEMA = _schema(("path", _S), ("modified_at", _NTZ), ("length", _L))
MANIFEST_SCHEMA = _schema(("month", _S), ("source_id", _S), ("url", _S), ("dest_dir", _S))


def raw_path(raw_root: str, name: str) -> str:
    """Location of a raw table stored as ``<root>/<name>.parquet``."""
    return f"{raw_root.rstrip('/')}/{name}.parquet"


def check_columns_present(spark: SparkSession, paths: str | Sequence[str], names: Iterable[str]) -> None:
    """Fail when a named column is absent from the files' own schema.

    With a declared schema a misspelt column would silently read as NULL; this keeps
    it an error. Only the file footers are read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    stored = set(spark.read.parquet(*paths).columns)
    missing = [n for n in names if n not in stored]
    if missing:
        raise ValueError(f"columns {missing} are not in the files at {paths}")


def scan_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    *,
    file_format: str = "parquet",
    ignore_corrupt: bool = False,
    multiline: bool | None = None,
    header: bool = True,
    with_landing: bool = False,
    base_path: str | None = None,
) -> DataFrame:
    """Read files (globs allowed) with a declared schema.

    ``ignore_corrupt`` skips unreadable files for this read only. ``with_landing`` adds
    ``landed_file`` and ``landed_at`` from the file metadata, so a Bronze scan of raw
    files gives the same frame as the landed tables. ``base_path`` keeps ``key=value``
    folders below it (such as year= and month=) as columns of a glob read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", str(ignore_corrupt).lower())
    if file_format == "json":
        reader = reader.option("multiLine", str(bool(multiline)).lower())
    elif file_format == "csv":
        reader = reader.option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.format(file_format).load(paths)
    if with_landing:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("landed_file"),
            utc_wall_time(F.col("_metadata.file_modification_time")).alias("landed_at"),
        )
    return df


def scan_reporting_skipped(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    *,
    file_format: str = "parquet",
    multiline: bool | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A tolerant read that also reports what it skipped.

    Returns the rows of every readable file (with ``landed_file`` and ``landed_at``) and
    the listed files that yielded no row: unreadable or empty ones. The second frame
    anti-joins a metadata-only listing of the same paths with the files rows came from.
    """
    rows = scan_files(spark, paths, schema, file_format=file_format, ignore_corrupt=True, multiline=multiline, with_landing=True)
    paths = [paths] if isinstance(paths, str) else list(paths)
    # Only the metadata columns spell a path alike in both reads.
    listed = spark.read.format("binaryFile").load(paths).select("path", "length", F.col("_metadata.file_path").alias("landed_file"))
    return rows, listed.join(rows.select("landed_file").distinct(), "landed_file", "left_anti").drop("landed_file")


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    for kinds, widest in (((T.ByteType, T.ShortType, T.IntegerType, T.LongType), T.LongType()), ((T.FloatType, T.DoubleType), T.DoubleType())):
        if isinstance(a, kinds) and isinstance(b, kinds):
            return widest
    raise ValueError(f"files store a column as {a.simpleString()} and as {b.simpleString()}")


def widest_schema(spark: SparkSession, paths: Sequence[str]) -> T.StructType:
    """The columns of Parquet files without a declared schema, each at its widest integer or float type.

    Reads one footer per file. Other differences of type are an error.
    """
    found: dict[str, T.DataType] = {}
    for path in paths:
        for f in spark.read.parquet(path).schema:
            found[f.name] = _wider(found.get(f.name, f.dataType), f.dataType)
    return T.StructType([T.StructField(name, kind) for name, kind in found.items()])


def read_raw(spark: SparkSession, raw_root: str, name: str, schema: T.StructType) -> DataFrame:
    """A raw table of ``raw_root`` read with its declared schema."""
    return scan_files(spark, raw_path(raw_root, name), schema)


def read_yellow_rides(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "yellow_rides", YELLOW_RAW_SCHEMA)


def read_hire_rides(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "hire_rides", HIRE_RAW_SCHEMA)


def read_zone_lookup(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "zone_lookup", ZONE_CSV_SCHEMA)


def read_news_envelopes(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "news_envelopes", NEWS_ENVELOPE_SCHEMA)


def read_audit_log(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "audit_log", AUDIT_SCHEMA)


def read_bronze_listing(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "bronze_files", BRONZE_LISTING_SCHEMA)


def read_manifest(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "landing_manifest", MANIFEST_SCHEMA)
