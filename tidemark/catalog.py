"""The declarative source catalog.

Each source names where its raw files are, the Silver table it feeds, the raw reader
(``format``, Parquet when absent), optional merge keys, an optional timestamp column
whose calendar month partitions the table, and ``mappings`` from raw names to Silver
names in output order. Adding a source needs only a new catalog entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSpec:
    source_id: str
    source_path: str
    target_table: str
    mappings: tuple[tuple[str, str], ...]  # (target, source) in output order
    format: str = "parquet"
    merge_keys: tuple[str, ...] | None = None
    partition_by: str | None = None
    url: str | None = None
    # Declared Silver types for mapped targets; a target not listed keeps its raw type.
    types: Mapping[str, T.DataType] = field(default_factory=dict)

    @property
    def job_id(self) -> str:
        return f"{self.source_id}_silver_ingest"

    @property
    def last_row_wins(self) -> bool:
        """Text files are written in an order, so there the later row of a key counts; rows of a
        Parquet file have none, and different rows of one key are quarantined."""
        return self.format != "parquet"

    @property
    def targets(self) -> list[str]:
        return [t for t, _ in self.mappings]

    @property
    def sources(self) -> list[str]:
        return [s for _, s in self.mappings]

    def with_mapping(self, target: str, source: str) -> SourceSpec:
        """The same source with one more mapped column appended."""
        return SourceSpec(
            self.source_id,
            self.source_path,
            self.target_table,
            self.mappings + ((target, source),),
            self.format,
            self.merge_keys,
            self.partition_by,
            self.url,
            dict(self.types),
        )


class CatalogError(ValueError):
    """The catalog does not fit the raw data; raised before any load starts."""


# Declared Silver types that differ from the raw reader's types: the zone CSV is text.
DECLARED_TYPES: dict[str, dict[str, T.DataType]] = {
    "taxi_zones": {"location_id": T.IntegerType()},
}


def _m(*pairs: str) -> tuple[tuple[str, str], ...]:
    return tuple((pairs[i], pairs[i + 1]) for i in range(0, len(pairs), 2))


# The built-in catalog: yellow cab trips, high-volume for-hire trips and the zone lookup.
YELLOW_TAXI = SourceSpec(
    source_id="yellow_taxi",
    source_path="bronze/yellow_trips/year=*/month=*/*.parquet",
    target_table="silver.yellow_trips",
    mappings=_m(
        "vendor_id", "VendorID",
        "pickup_time", "tpep_pickup_datetime",
        "dropoff_time", "tpep_dropoff_datetime",
        "passenger_count", "passenger_count",
        "trip_distance", "trip_distance",
        "total_amount", "total_amount",
        "pickup_location_id", "PULocationID",
    ),
    merge_keys=("vendor_id", "pickup_time"),
    partition_by="pickup_time",
)
HVFHV_TAXI = SourceSpec(
    source_id="hvfhv_taxi",
    source_path="bronze/hvfhv/year=*/month=*/*.parquet",
    target_table="silver.for_hire",
    mappings=_m(
        "vendor_id", "hvfhs_license_num",
        "pickup_time", "pickup_datetime",
        "dropoff_time", "dropoff_datetime",
        "passenger_count", "passenger_count",
        "trip_distance", "trip_miles",
        "total_amount", "base_passenger_fare",
        "pickup_location_id", "PULocationID",
    ),
    partition_by="pickup_time",
)
TAXI_ZONES = SourceSpec(
    source_id="taxi_zones",
    source_path="bronze/static/zone_lookup.csv",
    target_table="silver.zones",
    mappings=_m("location_id", "LocationID", "borough", "Borough", "zone", "Zone"),
    format="csv",
    merge_keys=("location_id",),
    url="https://trips.example.org/misc/zone_lookup.csv",
    types={"location_id": T.IntegerType()},
)
DEFAULT_CATALOG = (YELLOW_TAXI, HVFHV_TAXI, TAXI_ZONES)

def specs_from_rows(rows: Iterable[Mapping]) -> list[SourceSpec]:
    specs = []
    for r in rows:
        mappings = tuple((m["target"], m["source"]) for m in r["mappings"])
        keys = r.get("merge_keys")
        specs.append(
            SourceSpec(
                source_id=r["source_id"],
                source_path=r["source_path"],
                target_table=r["target_table"],
                mappings=mappings,
                format=(r.get("format") or "parquet").lower(),
                merge_keys=tuple(keys) if keys is not None else None,
                partition_by=r.get("partition_by"),
                url=r.get("url"),
                types=DECLARED_TYPES.get(r["source_id"], {}),
            )
        )
    return specs


def load_catalog(catalog: DataFrame) -> list[SourceSpec]:
    """Catalog rows in their stored order. The catalog is configuration, one row per source."""
    ordered = catalog.withColumn("_pos", F.monotonically_increasing_id()).orderBy("_pos").drop("_pos")
    return specs_from_rows(r.asDict(recursive=True) for r in ordered.collect())


def mapping_report(spark: SparkSession, specs: Sequence[SourceSpec], raw_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per mapping entry: whether its raw column exists and its role as key or partition."""
    rows = []
    for s in specs:
        cols = set(raw_columns.get(s.source_id, ()))
        for pos, (target, source) in enumerate(s.mappings):
            rows.append(
                (
                    s.source_id,
                    pos,
                    target,
                    source,
                    source in cols,
                    bool(s.merge_keys) and target in s.merge_keys,
                    s.partition_by is not None and target == s.partition_by,
                )
            )
    schema = "source_id string, position int, target string, source string, present boolean, is_merge_key boolean, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def _problems(s: SourceSpec, formats: Sequence[str]) -> list[str]:
    found = []
    if s.format not in formats:
        found.append(f"unknown format {s.format!r}")
    targets = set(s.targets)
    if len(targets) != len(s.mappings):
        found.append("a target name is mapped twice")
    for k in s.merge_keys or ():
        if k not in targets:
            found.append(f"merge key {k!r} is not a mapped target")
    if s.partition_by is not None and s.partition_by not in targets:
        found.append(f"partition column {s.partition_by!r} is not a mapped target")
    return found


def validate_specs(specs: Sequence[SourceSpec], formats: Sequence[str] = ("parquet", "csv", "json"), raw_columns: Mapping[str, Sequence[str]] | None = None) -> None:
    """Reject the whole catalog before any load when a source in it cannot work.

    ``raw_columns`` gives the columns of each source's raw data, where they are known.
    """
    problems = []
    seen = set()
    for s in specs:
        if s.source_id in seen:
            problems.append(f"{s.source_id}: listed twice")
        seen.add(s.source_id)
        found = _problems(s, formats)
        if raw_columns is not None and s.source_id in raw_columns:
            cols = set(raw_columns[s.source_id])
            found += [f"mapped column {c!r} is not in the raw data" for c in s.sources if c not in cols]
        problems += [f"{s.source_id}: {p}" for p in found]
    if problems:
        raise CatalogError("; ".join(problems))


def validate_catalog(specs: Sequence[SourceSpec], raw_columns: Mapping[str, Sequence[str]]) -> None:
    """``validate_specs`` where the raw data of some sources can be looked at."""
    validate_specs(specs, raw_columns=raw_columns)
