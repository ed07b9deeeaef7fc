"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it is in it.

Rows are leaves of one tree per source, in the order of doc_id, and the sources' roots are the
leaves of one more. A row's place is counted, not sorted for: the doc_ids of each source are
bits in bitmaps of 32,768 ids, a directory holds how many rows come before each bitmap, and
the bits below a row's own give the rest. Digests then go into arrays by place, each of which
is reduced by several levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import saved

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes that become one on the next level.
FAN = 3
# Levels reduced at once, so an array holds up to 3^8 = 6561 digests.
LEVELS = 8
BITMAP_IDS = 1 << 15

_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_NODES = "tree string, size long, place long, digest string"


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """SHA-256 in hex of a row's COLUMNS, each as its UTF-8 length, a colon and its value, or ``-`` for null.

    ``columns`` gives expressions to use in place of columns.
    """
    values = [(columns or {}).get(name, F.col(name)).cast("string") for name in COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by way of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 in hex of all siblings in ``proof``, from the leaf's up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def running_total(rows: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows before each, in ``order``.

    The rows are sorted in ranges, and only one sum per range goes through a single task.
    """
    ranges = rows.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = saved(ranges, "ranges")
    own = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.sum("_value").alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    total = F.coalesce(F.sum("_value").over(own), F.lit(0)) + F.col("_start")
    return ranges.join(starts, "_range").withColumn(name, total).drop("_range", "_start", "_value")


def _bits_below(bits: Column, position: Column) -> Column:
    """How many bits of a bitmap are set below ``position``."""
    byte = F.shiftright(position, 3)
    last = F.conv(F.hex(F.substring(bits, byte + 1, F.lit(1))), 16, 2)
    # The last byte's lower bits are the last digits of its binary form.
    lower = F.right(F.lpad(last, 8, "0"), F.pmod(position, F.lit(8)))
    return F.bitmap_count(F.substring(bits, F.lit(1), byte)) + F.length(F.replace(lower, F.lit("0"), F.lit("")))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, digest and others) with ``place``, from 0 in each tree, and its ``size``.

    Places ascend by ``id``. Where ids repeat within a tree, equal rows become one and places
    are found by sorting, ties by digest.
    """
    # Shifts round down, so negative ids keep their order too.
    keyed = leaves.withColumns({"bitmap": F.shiftright("id", 15), "position": F.col("id").bitwiseAND(BITMAP_IDS - 1)})
    directory = saved(keyed.groupBy("tree", "bitmap").agg(F.bitmap_construct_agg("position").alias("bits"), F.count("*").alias("rows")), "doc-id-bitmaps")
    if directory.where(F.col("rows") > F.bitmap_count("bits")).isEmpty():
        counted = running_total(directory.select("tree", "bitmap", "rows"), ["tree", "bitmap"], F.col("rows"), "before")
        trees = counted.groupBy("tree").agg(F.min("before").alias("start"), F.sum("rows").alias("size"))
        directory = directory.drop("rows").join(counted.join(trees, "tree").select("tree", "bitmap", "size", (F.col("before") - F.col("start")).alias("before")), ["tree", "bitmap"])
        place = F.col("before") + _bits_below(F.col("bits"), F.col("position"))
        return keyed.join(directory, ["tree", "bitmap"]).withColumn("place", place).drop("bitmap", "position", "bits", "before")
    counted = saved(running_total(leaves.distinct(), ["tree", "id", "digest"], F.lit(1), "before"), "sorted-leaves")
    trees = counted.groupBy("tree").agg(F.min("before").alias("start"), F.count("*").alias("size"))
    return counted.join(trees, "tree").withColumn("place", F.col("before") - F.col("start")).drop("before", "start")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """An array's digests and those of the levels above, for a tree of ``size`` nodes."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _slots(nodes: pa.Table) -> tuple[list[int], list[str]]:
    """Each row's slot in its array, and the array."""
    slots = [place % FAN**LEVELS for place in nodes.column("place").to_pylist()]
    array = [""] * len(slots)
    for slot, digest in zip(slots, nodes.column("digest").to_pylist()):
        array[slot] = digest
    return slots, array


def _reduce(nodes: pa.Table) -> pa.Table:
    size, place = nodes.column("size")[0].as_py(), nodes.column("place")[0].as_py()
    top = _levels(_slots(nodes)[1], size)[-1]
    above = -(-size // FAN**LEVELS)
    return pa.table({"tree": nodes.column("tree")[:1], "size": pa.array([above]), "place": pa.array([place // FAN**LEVELS]), "digest": pa.array(top)})


def _prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
    slots, array = _slots(nodes)
    levels = _levels(array, nodes.column("size")[0].as_py())[:-1]
    rest = above.column("proof")[0].as_py()
    proofs = []
    for slot in slots:
        proof = []
        for level in levels:
            run = slot - slot % FAN
            proof.append({"before": "".join(level[run:slot]), "after": "".join(level[slot + 1 : run + FAN])})
            slot //= FAN
        proofs.append(proof + rest)
    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return nodes.append_column("proof", pa.array(proofs, steps))


def _array_key() -> Column:
    return F.floor(F.col("place") / FAN**LEVELS).alias("array")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, size, place, digest), then the nodes of every LEVELS-th level, up to the trees' roots."""
    found = [nodes]
    while True:
        above = saved(found[-1].select("tree", "size", "place", "digest").groupBy("tree", _array_key()).applyInArrow(_reduce, _NODES), "merkle-nodes")
        found.append(above)
        if above.where("size > 1").isEmpty():
            return found


def descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The first of ``levels`` with each node's ``proof``, given the ``proofs`` (tree, place, proof) of the last."""
    for nodes in reversed(levels[:-1]):
        arrays, above = nodes.groupBy("tree", _array_key()), proofs.select("tree", "place", "proof").groupBy("tree", "place")
        proofs = arrays.cogroup(above).applyInArrow(_prove, T.StructType([*nodes.schema, T.StructField("proof", _PROOF)]))
    return proofs


def build_manifest(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """The Merkle manifest of ``docs`` (doc_id, source, lang, n_chars, text).

    One row per input row: ``doc_id``, ``source``, ``leaf``, ``subroot`` (its source's root),
    ``root`` and ``proof``, the siblings before and after its node on each level; ``fold`` leads
    from a leaf to the root. ``carry`` adds columns computed from a row.

    Leaves ascend by doc_id, null first, and sources by their bytes, null first. Rows equal in
    all these columns are one leaf and give one row; others that share a doc_id are ordered by
    leaf. Other columns are ignored. An empty table gives no rows.
    """
    carry = carry or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    # A null id takes the place below all others.
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    leaves = saved(docs.select(tree.alias("tree"), order.alias("id"), leaf_digest().alias("digest"), "doc_id", *[c.alias(f"_{name}") for name, c in carry.items()]), "leaves")
    nodes = saved(place_leaves(leaves), "placed-leaves")
    levels = climb(nodes)
    if levels[-1].isEmpty():
        return docs.limit(0).select("doc_id", "source", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root")], F.lit(None).cast(_PROOF).alias("proof"), *[c.alias(name) for name, c in carry.items()])
    # The sources' roots are the leaves of the last tree.
    sources = running_total(levels[-1].select(F.col("tree").alias("of"), "digest"), ["of"], F.lit(1), "place")
    sources = saved(sources.withColumns({"tree": F.lit(""), "size": F.count("*").over(Window.partitionBy())}), "merkle-sources")
    top = climb(sources)
    root = top[-1].first().digest
    proofs = saved(descend(top, top[-1].withColumn("proof", F.array().cast(_PROOF))).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"), "source-proofs")
    proven = descend(levels, proofs).join(proofs.select("tree", "subroot"), "tree")
    source = F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source")
    return proven.select("doc_id", source, F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof", *[F.col(f"_{name}").alias(name) for name in carry])
