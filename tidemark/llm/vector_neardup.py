"""Near-duplicate vectors: tiles compared in the order of principal components.

All vectors are turned so that their leading dimensions carry most of their length. For a
pair, the product over the leading dimensions plus the product of what length remains in each
is as much as its cosine can reach, so most pairs are settled by a few dimensions, and only
the others are computed in full. Tiles of bounded size are paired within each label; a pair
of tiles returns counts and group representatives, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shared import saved

LEAST_COSINE = 0.93
TILE_ROWS = 2048
LEADING = 16
# Vectors that the rotation is fitted on, about. It affects speed, never results.
MAX_SAMPLE = 10_000

_FOUND = "vec_id long, n_links long, joined long"


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes, the one of most variation first."""
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    return axes[:, ::-1]


def linked_rows(left: np.ndarray, right: np.ndarray, least: float, leading: int = LEADING) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose cosine reaches ``least``."""
    rest = [np.sqrt(np.maximum(0, 1 - (side[:, :leading] ** 2).sum(1))) for side in (left, right)]
    reach = left[:, :leading] @ right[:, :leading].T + np.outer(*rest)
    # The slack covers rounding in the bound.
    a, b = np.nonzero(reach >= least - 1e-9)
    exact = np.concatenate([np.einsum("ij,ij->i", left[a[i : i + 65536]], right[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.empty(0)])
    return a[exact >= least], b[exact >= least]


def _compare_tiles(axes: np.ndarray, least: float):
    def compare(rows: pa.Table) -> pa.Table:
        ids, copies, tile = (rows.column(c).to_numpy() for c in ("vec_id", "copies", "tile"))
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ axes
        same = rows.column("low")[0].as_py() == rows.column("high")[0].as_py()
        first = np.flatnonzero(tile == rows.column("low")[0].as_py())
        second = first if same else np.flatnonzero(tile != tile[first[0]]) if len(first) else first
        pairs = []
        for at in range(0, len(first), 512):
            a, b = linked_rows(vectors[first[at : at + 512]], vectors[second], least)
            a, b = first[at + a], second[b]
            pairs.append((a[a < b], b[a < b]) if same else (a, b))
        a, b = (np.concatenate([p[k] for p in pairs] or [np.empty(0, np.int64)]).astype(np.int64) for k in (0, 1))
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        joined = ids.copy()
        while True:
            before = joined.copy()
            np.minimum.at(joined, a, before[b])
            np.minimum.at(joined, b, joined[a])
            if (joined == before).all():
                break
        some = links > 0
        return pa.table({"vec_id": ids[some], "n_links": links[some].astype(np.int64), "joined": joined[some]})

    return compare


def find_near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more, and their groups.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. One row per input
    row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id that links reach) and ``kept`` (whether it is that one). A vector that is
    null, empty, all zero, or holds a null or non-finite number is linked with nothing, as is
    one without label or vec_id. Vectors of different lengths are never linked.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    keys = ["label", "width", "hash_a", "hash_b"]
    # Adding zero makes one value of 0.0 and -0.0.
    plain = F.transform(values, lambda x: x + F.lit(0.0))
    rows = vectors.select("vec_id", "label", plain.alias("vector"), F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"))
    rows = saved(rows.withColumns({"width": F.size("vector"), "hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector")}), "vectors")
    # Equal vectors are compared once.
    distinct = saved(rows.where("usable").groupBy(*keys).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    groups = distinct.groupBy("label", "width").agg(F.count("*").alias("n"))
    tiled = distinct.join(groups, ["label", "width"]).withColumn("tiles", F.ceil(F.col("n") / tile_rows).cast("int")).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})

    found = None
    for width in [row.width for row in groups.select("width").distinct().collect()]:
        own = distinct.where(F.col("width") == width)
        share = min(1.0, MAX_SAMPLE / max(1, own.count()))
        sample = np.array([row.vector for row in own.where(F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").collect()]).reshape(-1, width)
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        part = paired.where(F.col("width") == width).select("label", "low", "high", "tile", "vec_id", "copies", "vector")
        part = part.groupBy("label", "low", "high").applyInArrow(_compare_tiles(principal_axes(sample), least), _FOUND)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(found, "tile-links")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    settled = distinct.select(*keys, "vec_id", "copies").join(links, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    settled = saved(settled.select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")), "vector-groups")
    grouped = rows.where("usable").join(settled, keys).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
