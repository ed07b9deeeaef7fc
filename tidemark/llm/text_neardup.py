"""Near-duplicate documents: MinHash bands propose pairs, odd sketches screen them, full sets decide.

Every document gets SAMPLES MinHash values of its set of word shingles. Bands of these are the
buckets that bring similar documents together. The same values are also folded into an odd
sketch, a bitmap in which each value flips one bit: the number of bits in which two sketches
differ estimates a high similarity closely, so a few bytes per document reject almost every
chance meeting. What passes is compared by the full sets.

Documents with equal sets are one class, represented by its smallest doc_id. In a bucket, each
member is first compared with a few leading members only. Once these links have joined most
of a bucket, the members still apart from the rest are compared with all others in blocks, so
no link between components is missed while a large group never costs the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.llm.components import connected_components
from tidemark.llm.shared import saved
from tidemark.llm.words import by_slices, find_words, flat_bytes, mix, runs, shingles

SHINGLE_WORDS = 5
# Links need 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
# 32 bands of 4 values: two documents at the least similarity share one with all but 5 in a million.
SAMPLES, BANDS = 128, 32
SKETCH_BITS = 512
# Sketches that differ in more bits are not compared: at the least similarity, 57 differ on
# average with a deviation of 9.
MOST_DIFFERING = 100
LEADERS = 3
# Documents on each side that one task compares in full.
BLOCK = 500
# Text whose words are held as arrays at once; these take many times its room.
SLICE_BYTES = 1 << 20
# Places of the bit table that tells which texts may be needed: half a million numbers at most.
MARKS = 1 << 25

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCHES = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    words = find_words(texts)
    values, first = shingles(words.hashes(), words.first, SHINGLE_WORDS)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]


def min_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES minima for each run of ``values`` that begins at ``starts``; no run is empty."""
    return np.column_stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS])


def _sketch(texts: pa.Array) -> tuple[np.ndarray, ...]:
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    digests = np.zeros((2, len(sets)), np.uint64)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    sketch = np.zeros((len(sets), SKETCH_BITS // 64), np.uint64)
    if len(full):
        values = np.concatenate([sets[i] for i in full])
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        for k in range(2):
            digests[k, full] = np.add.reduceat(mix(values + np.uint64(k + 1)), starts)
        minima = min_hashes(values, starts)
        rows = SAMPLES // BANDS
        keys = sum(minima[:, r::rows] * _FACTORS[r] for r in range(rows))
        bands[full] = mix(keys + np.arange(BANDS, dtype=np.uint64))
        # Each sample, told apart by its number, flips one bit.
        bits = (mix(minima + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
        flips = np.bincount((bits + np.arange(len(full))[:, None] * SKETCH_BITS).ravel(), minlength=len(full) * SKETCH_BITS)
        sketch[full] = np.packbits((flips & 1).astype(np.uint8)).view("<u8").reshape(len(full), -1)
    return sizes, digests[0], digests[1], bands, sketch


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.view(np.int64).ravel()))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for sizes, a, b, bands, sketch in by_slices(_sketch, batch.column("text"), SLICE_BYTES):
            ids, hashes = (batch.column(c).slice(done, len(sizes)) for c in ("doc_id", "text_hash"))
            done += len(sizes)
            yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), _lists(bands), _lists(sketch)], names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands", "sketch"])


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full sets of two texts reach the least similarity."""
    out = []
    sizes = sum(np.diff(flat_bytes(side)[1]) for side in (left, right))
    for start, stop in runs(sizes, SLICE_BYTES):
        for a, b in zip(*(shingle_sets(side.slice(start, stop - start)) for side in (left, right))):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= LEAST_PERCENT * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


def _differing(a: Column, b: Column) -> Column:
    return F.reduce(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are similar enough by their full sets."""
    left, right = (texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")) for end in "ab")
    return saved(pairs.join(left, "a").join(right, "b").where(_similar("text_a", "text_b")).select("a", "b"), "links")


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _texts_of(named: DataFrame, texts: DataFrame) -> DataFrame:
    """The text of each row of ``named`` (node, doc_id, text_hash), as doc_id (the node) and text.

    A table of bits, small enough for every task, rules out nearly all other texts where they
    are read, so only those wanted are shuffled.
    """
    key = ["doc_id", "text_hash"]
    place = F.pmod(F.xxhash64(*key), F.lit(MARKS))
    marks = named.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits"))
    placed = texts.withColumn("place", place).withColumn("word", F.shiftright("place", 6))
    likely = placed.join(F.broadcast(marks), "word").where(F.getbit("bits", F.col("place").bitwiseAND(63)) == 1).select(*key, "text")
    # Rows may repeat a doc_id and its text.
    return likely.join(named, key).groupBy(*key).agg(F.first("node").alias("node"), F.max("text").alias("text")).select(F.col("node").alias("doc_id"), "text")


def near_duplicate_links(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all near-duplicates among ``classes`` (node, row, bands, sketch).

    ``row`` has the doc_id and text_hash by which ``texts`` holds a class's text. The links are
    between nodes and span every component; links inside a component may be left out.
    """
    named = classes.select("node", "row.doc_id", "row.text_hash")
    classes = classes.select(F.col("node").alias("doc_id"), "bands", "sketch")
    members = classes.select("doc_id", F.explode("bands").alias("band"))
    crowded = saved(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "crowded-buckets")
    shared = members.join(crowded, "band")
    # Only documents that share a bucket go on.
    met = saved(shared, "bucket-members")
    sketches = saved(classes.select("doc_id", "sketch").join(met.select("doc_id").distinct(), "doc_id", "left_semi"), "sketches")
    wanted = saved(named.join(sketches.select(F.col("doc_id").alias("node")), "node", "left_semi"), "candidates")
    met_texts = saved(_texts_of(wanted, texts), "candidate-texts")
    members = saved(met.join(sketches, "doc_id"), "sketched-members")

    member = F.struct("doc_id", "sketch")
    leading = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)).alias("order"), member.alias("member")))["member"] for k in range(LEADERS)]
    leaders = saved(members.groupBy("band").agg(F.array(*leading).alias("leaders")), "bucket-leaders")
    led = members.join(leaders, "band").select("doc_id", "sketch", F.posexplode("leaders").alias("k", "leader")).where("doc_id <> leader.doc_id")
    near = led.withColumn("differing", _differing(F.col("sketch"), F.col("leader.sketch"))).where(F.col("differing") <= MOST_DIFFERING)
    # Of all its buckets' leaders, each member is compared with the closest of each kind.
    closest = near.groupBy("doc_id", "k").agg(F.min(F.struct("differing", F.col("leader.doc_id").alias("other")))["other"].alias("other"))
    pairs = saved(closest.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct(), "leader-pairs")
    links = _confirmed(pairs, met_texts)

    # Buckets whose members are not all joined yet: those outside a bucket's largest component
    # meet the members of all buckets that this component leads.
    labelled = saved(_with_component(members.select("band", "doc_id"), connected_components(links)), "labelled-members")
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = saved(sizes.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts")).where("parts > 1").drop("parts"), "split-buckets")
    apart = saved(labelled.join(split, "band").select("largest", "doc_id", "component").distinct(), "split-components")
    return links.unionByName(_rest_of_links(apart, met_texts))


def _rest_of_links(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of the documents outside a component with those of other components they met.

    Both sides are dealt into blocks of bounded size, and a task compares two blocks.
    """
    outside = F.col("component") != F.col("largest")
    blocks = lambda condition: F.ceil(F.count(F.when(condition, 1)) / BLOCK).cast("int")
    counted = saved(apart.groupBy("largest").agg(blocks(outside).alias("outer_blocks"), blocks(F.lit(True)).alias("inner_blocks")), "split-sizes")
    own = lambda side: F.pmod(F.xxhash64("doc_id"), F.col(f"{side}_blocks")).cast("int").alias(f"{side}_block")
    every = lambda side: F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)).alias(f"{side}_block")
    dealt = apart.join(counted, "largest")
    inner = dealt.select("largest", "doc_id", "component", F.lit(False).alias("outer"), own("inner"), every("outer"))
    outer = dealt.where(outside).select("largest", "doc_id", "component", F.lit(True).alias("outer"), own("outer"), every("inner"))
    sides = saved(inner.unionByName(outer), "compared-blocks").join(texts, "doc_id")
    return saved(sides.groupBy("largest", "inner_block", "outer_block").applyInArrow(_compare_blocks, "a long, b long"), "links")


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Of each outer document's links with inner ones, one for every component."""
    rows = rows.combine_chunks()
    sets = [s for part in by_slices(shingle_sets, rows.column("text").chunk(0)) for s in part]
    sizes = np.array([len(s) for s in sets])
    ids, components, outer = (rows.column(c).to_numpy() for c in ("doc_id", "component", "outer"))
    outside, inside = np.flatnonzero(outer), np.flatnonzero(~outer)
    found = {}
    if len(outside) and len(inside):
        # All shingles of the outer side, and whose they are.
        values, owner = np.concatenate([sets[i] for i in outside]), np.repeat(np.arange(len(outside)), sizes[outside])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        for i in inside:
            low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(outside))
            linked = 100 * both >= LEAST_PERCENT * (sizes[outside] + sizes[i] - both)
            for j in outside[linked & (components[outside] != components[i])]:
                found.setdefault((ids[j], components[i]), ids[i])
    a, b = [int(j) for j, _ in found], [int(i) for i in found.values()]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document of ``docs`` (doc_id, text) belongs to.

    One row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest doc_id that links reach), ``kept`` (whether it is that one) and ``text_hash`` (the
    text's xxhash64). Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer words than a shingle is one shingle. Documents without words are linked with
    nothing and kept. So are rows without a doc_id, whose component is null. Rows that give one
    doc_id different texts are documents of their own, told apart by ``text_hash``. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketched = saved(texts.mapInArrow(_sketch_batches, _SKETCHES), "document-sketches")
    linkable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest = ["set_a", "set_b", "n_shingles"]
    classes = linkable.groupBy(*digest).agg(F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    # A doc_id may stand for several texts, so each class gets a number of its own.
    classes = saved(classes.withColumn("node", F.monotonically_increasing_id()), "equal-sets")
    links = near_duplicate_links(classes, texts)
    joined = _with_component(classes.select(*digest, F.col("row.doc_id").alias("least"), F.col("node").alias("doc_id")), connected_components(links))
    joined = saved(joined.select(*digest, "least", "component"), "set-components")
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    found = saved(joined.join(smallest, "component").select(*digest, "component_id"), "set-groups")
    grouped = linkable.select("doc_id", "text_hash", *digest).join(found, digest).select("doc_id", "n_shingles", "component_id", "text_hash")
    alone = sketched.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash")
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    return grouped.unionByName(alone).select("doc_id", "n_shingles", "component_id", kept, "text_hash")
