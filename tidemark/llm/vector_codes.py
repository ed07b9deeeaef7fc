"""Vector codes: each vector as one entry number per part, by product quantization.

The codebooks are fitted by Lloyd's algorithm on integers. A block of vectors keeps one tree
per part and each codebook has its own; both are walked together. Bounds on the distance
between two nodes drop the entries that cannot be the nearest to anything in a node. A node
left with one entry is assigned as a whole, by sums cached for it; only leaves where several
remain are compared point by point. All results are exact and don't depend on the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger components are cut to this, so that all sums of squares fit 64 bits.
LARGEST = 1 << 24
# Vectors in one block, and points in a tree's leaf.
BLOCK_ROWS = 4096
LEAF = 8

_BLOCKS = "rows int, points binary, places binary, members array<struct<vec_id:long,label:string>>"


def _boxes(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of the nodes of ``size`` neighbouring points, all parts in a row."""
    nodes = points.reshape(-1, size, points.shape[-1])
    return nodes.min(1), nodes.max(1)


def tree_order(points: np.ndarray) -> np.ndarray:
    """For each part of ``points`` (parts, 2^k points, width), an order that makes it a tree.

    A node is a run of 2^i points: the first half of a node lies below the second in the
    dimension in which the node is widest.
    """
    parts, count, width = points.shape
    order = np.tile(np.arange(count), (parts, 1))
    size = count
    while size > 1:
        placed = np.take_along_axis(points, order[:, :, None], 1)
        low, high = _boxes(placed, size)
        widest = (high - low).argmax(1)
        values = np.take_along_axis(placed.reshape(-1, size, width), widest[:, None, None], 2)[:, :, 0]
        halves = np.argpartition(values, size // 2, axis=1)
        order = np.take_along_axis(order.reshape(-1, size), halves, 1).reshape(parts, count)
        size //= 2
    return order


def _padded(count: int) -> int:
    return 1 << max(0, count - 1).bit_length()


class EntryTrees:
    """The trees of all parts' codebooks (parts, entries, width)."""

    def __init__(self, codebooks: np.ndarray):
        parts, entries, _ = codebooks.shape
        # The last entry fills up the tree; a copy of an entry never changes which is nearest.
        filled = np.minimum(np.arange(_padded(entries)), entries - 1)
        order = tree_order(codebooks[:, filled])
        self.entry = filled[order].ravel()
        placed = np.take_along_axis(codebooks, filled[order][:, :, None], 1)
        self.levels = [_boxes(placed, self.entry.size // parts >> depth) for depth in range(_padded(entries).bit_length())]


def assign(points: np.ndarray, rows: int, places: np.ndarray, codebooks: np.ndarray, sums_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Assign a block's parts to their nearest entries, ties to the lower one.

    ``points`` (parts, 2^k, width) are in tree order, ``places`` says which row each is of; those
    from ``rows`` on only fill up the trees. Returns each entry's sums and counts (parts,
    entries, width + 1), or the entry of each point (parts, 2^k) and nothing summed.
    """
    parts, count, width = points.shape
    entries = codebooks.shape[1]
    trees = EntryTrees(codebooks)
    leaf = min(LEAF, count)
    # Sums over points up to each place, so that a node's sum is a difference.
    real = (places < rows)[:, :, None]
    cached = np.zeros((parts * count + 1, width + 1), np.int64)
    np.cumsum(np.concatenate((points * real, real), 2).reshape(-1, width + 1), axis=0, out=cached[1:])
    totals = np.zeros((parts * entries, width + 1), np.int64)
    codes = np.zeros((parts, count), np.int64) if not sums_only else np.empty((0, 0), np.int64)

    node = other = np.arange(parts)
    size, depth = count, 0
    while len(node):
        low, high = (corner[node] for corner in _boxes(points, size))
        entry_low, entry_high = (corner[other] for corner in trees.levels[depth])
        apart = np.maximum(0, np.maximum(low - entry_high, entry_low - high))
        reach = np.maximum(high - entry_low, entry_high - low)
        nearest, farthest = (apart * apart).sum(1), (reach * reach).sum(1)
        # Pairs are ordered by node. Something of the entry node is within `farthest` of each point.
        first = np.flatnonzero(np.diff(node, prepend=-1))
        within = np.minimum.reduceat(farthest, first)
        possible = nearest <= np.repeat(within, np.diff(first, append=len(node)))
        node, other = node[possible], other[possible]
        if depth == len(trees.levels) - 1:
            # A node with one entry left is settled.
            first = np.flatnonzero(np.diff(node, prepend=-1))
            candidates = np.diff(first, append=len(node))
            whole = first[candidates == 1]
            entry = node[whole] // (count // size) * entries + trees.entry[other[whole]]
            if sums_only:
                np.add.at(totals, entry, cached[(node[whole] + 1) * size] - cached[node[whole] * size])
            else:
                codes.reshape(-1, size)[node[whole]] = (entry % entries)[:, None]
            left = np.repeat(candidates > 1, candidates)
            node, other = node[left], other[left]
            if size == leaf:
                break
        # Both trees are descended by a level, as far as they go.
        if size > leaf:
            node = np.repeat(2 * node, 2) + np.tile((0, 1), len(node))
            other = np.repeat(other, 2)
            size //= 2
        if depth < len(trees.levels) - 1:
            node = np.repeat(node, 2)
            other = np.repeat(2 * other, 2) + np.tile((0, 1), len(other))
            depth += 1
        by_node = np.argsort(node, kind="stable")
        node, other = node[by_node], other[by_node]

    if len(node):
        first = np.flatnonzero(np.diff(node, prepend=-1))
        part, entry = node // (count // size), trees.entry[other]
        inside = points.reshape(-1, size, width)
        gaps = inside[node] - codebooks[part, entry][:, None]
        # Distance first, then the entry's number.
        keys = (gaps * gaps).sum(2) * entries + entry[:, None]
        best = np.minimum.reduceat(keys, first) % entries
        if sums_only:
            kept = real.reshape(-1, size)[node[first]]
            values = np.concatenate((inside[node[first]], np.ones((*kept.shape, 1), np.int64)), 2)
            np.add.at(totals, (part[first][:, None] * entries + best)[kept], values[kept])
        else:
            codes.reshape(-1, size)[node[first]] = best
    return (totals.reshape(parts, entries, width + 1), codes)


def _build_blocks(parts: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                values = rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, parts, -1)
                filled = np.minimum(np.arange(_padded(rows.num_rows)), rows.num_rows - 1)
                points = values[filled].transpose(1, 0, 2)
                order = tree_order(points)
                placed = np.take_along_axis(points, order[:, :, None], 1)
                members = pa.StructArray.from_arrays([rows.column("vec_id"), rows.column("label")], ["vec_id", "label"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([rows.num_rows], pa.int32()),
                        pa.array([placed.astype("<i4").tobytes()]),
                        pa.array([order.astype("<i4").tobytes()]),
                        pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), members),
                    ],
                    names=["rows", "points", "places", "members"],
                )

    return build


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, pa.Array]]:
    for batch in batches:
        for i in range(batch.num_rows):
            places = np.frombuffer(batch.column("places")[i].as_buffer(), "<i4").reshape(parts, -1)
            points = np.frombuffer(batch.column("points")[i].as_buffer(), "<i4").astype(np.int64).reshape(*places.shape, -1)
            yield points, batch.column("rows")[i].as_py(), places, batch.column("members")[i].values


def _sum_parts(codebooks: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for points, rows, places, _ in _blocks(batches, len(codebooks)):
            total = total + assign(points, rows, places, codebooks, sums_only=True)[0]
        if not isinstance(total, int):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "total"])

    return work


def _encode_parts(codebooks: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.arange(len(codebooks))[:, None]
        for points, rows, places, members in _blocks(batches, len(codebooks)):
            placed = assign(points, rows, places, codebooks, sums_only=False)[1]
            gaps = points - codebooks[part, placed]
            codes, errors = np.empty_like(placed), np.empty_like(placed)
            codes[part, places], errors[part, places] = placed, (gaps * gaps).sum(2)
            code = np.ascontiguousarray(codes.T[:rows].astype(np.uint8))
            found = [members.field("vec_id"), members.field("label"), pa.array([row.tobytes().hex() for row in code]), pa.array(errors.sum(0)[:rows])]
            yield pa.RecordBatch.from_arrays(found, names=["vec_id", "label", "code", "error"])

    return work


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` (as text) and ``vector``: each component times SCALE, rounded down.

    Rows whose embedding is null, empty, or holds a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    whole = F.transform(values, lambda x: F.floor(F.least(F.greatest(x * SCALE, F.lit(-LARGEST)), F.lit(LARGEST))).cast("long"))
    return vectors.where(usable).select("vec_id", F.col("label").cast("string").alias("label"), whole.alias("vector"))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Encode ``vectors`` (vec_id, embedding, label) and return the codes and the codebooks.

    The codes are one row per usable vector: ``vec_id``, ``label`` (as text), ``code`` (two hex
    digits per part) and ``error`` (squared distance to the entries, in squared integer units).
    Unusable vectors are dropped (see ``integer_vectors``); so are those of another length than
    the vector of smallest vec_id. A length that ``parts`` doesn't divide is filled up with
    zeros. The codebooks (parts, entries, width) start as the vectors of the smallest distinct
    vec_ids, fewer where there are fewer; of rows with one vec_id, the least vector counts. All
    repeated rows are encoded. Other columns are ignored; no vectors give no codes.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits a part, so 1 to 256 entries")
    whole = integer_vectors(vectors)
    # As many ids and rows as there are entries.
    ids = [row.vec_id for row in whole.where("vec_id IS NOT NULL").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    start = whole.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    if not start:
        return whole.limit(0).select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    length = len(start[0].vector)
    missing = -length % parts
    first = np.array([[*row.vector, *[0] * missing] for row in start if len(row.vector) == length], np.int64)
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), missing)) if missing else F.col("vector")
    blocks = saved(whole.where(F.size("vector") == length).withColumn("vector", filled).mapInArrow(_build_blocks(parts), _BLOCKS), "vector-trees")
    for _ in range(rounds):
        # One number per entry and dimension.
        sums = blocks.mapInArrow(_sum_parts(codebooks), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        totals.ravel()[[row.place for row in sums]] = [row.total for row in sums]
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return blocks.mapInArrow(_encode_parts(codebooks), "vec_id long, label string, code string, error long"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over its label; null is one label."""
    codes = saved(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
