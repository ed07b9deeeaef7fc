"""Repeated passages: content-defined chunks with a gear rolling hash, matched by digest.

A text is cut wherever a hash of its last few bytes is the least far around, so the cuts depend
on nearby content alone and are never far apart: an insertion shifts positions, but a passage repeated elsewhere is cut
at the same places and most of its chunks have the same digests. Runs of chunks that other
documents also hold are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import saved
from tidemark.llm.words import by_slices, flat_bytes, mix

# A cut's hash is the least of so many on either side, which makes chunks of 25 bytes on average.
REACH = 12
# Bytes that count for a hash.
HASHED = 8
# Where no hash is the least for so many bytes, as in a row of dashes, one of equal ones is taken.
FAR_CUT = 64
# Bytes that a run of repeated chunks must cover. A passage loses up to a chunk at each end, so
# this finds passages of some fifty words, while chance repeats are far shorter.
LEAST_REPEATED = 120

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: h = 2 h + gear[byte], over the last 8 bytes."""
    total = _GEAR[data]
    for shift in (1, 2, 4):
        # Twice as many bytes with each step.
        earlier = total[:-shift] << np.uint16(shift)
        total = total.copy()
        total[shift:] += earlier
    return total


def _find_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The edges of all chunks, text edges included."""
    hashes = gear_hashes(data)
    least = hashes
    # The least of 2, 4, 8 and 12 hashes from each place on.
    for shift in (1, 2, 4, REACH - 8):
        least = np.minimum(least[:-shift], least[shift:])
    at = np.arange(REACH, len(data) - REACH)
    at = at[(hashes[at] <= least[at - REACH]) & (hashes[at] <= least[at + 1])]
    # Other texts must not count, so a text's edges have no cuts.
    text_of = np.searchsorted(offsets, at, "right") - 1
    at = at[(at - offsets[text_of] >= REACH + HASHED - 1) & (at + REACH < offsets[text_of + 1])]
    first = hashes[at] < least[at - REACH]
    edges = np.unique(np.concatenate((at[first] + 1, offsets)))
    # Equal hashes come in repetitive stretches: of those, one is taken every FAR_CUT bytes.
    equal = at[~first] + 1
    if len(equal):
        extra = (np.diff(edges) - 1) // FAR_CUT
        gap = np.repeat(np.arange(len(extra)), extra)
        wanted = edges[gap] + FAR_CUT * (np.arange(len(gap)) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
        taken = equal[np.minimum(np.searchsorted(equal, wanted), len(equal) - 1)]
        edges = np.union1d(edges, taken[(taken >= wanted) & (taken < edges[gap + 1])])
    return edges


def cut_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of all texts: the text each belongs to, its start and end byte, its digest."""
    data, offsets = flat_bytes(texts)
    edges = _find_cuts(data, offsets)
    starts, ends = edges[:-1], edges[1:]
    text_of = np.searchsorted(offsets, starts, "right") - 1
    raw = data.tobytes()
    digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    return text_of, starts - offsets[text_of], ends - offsets[text_of], digests


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch.column("doc_id"), 0
        for n, (text_of, starts, ends, digests) in by_slices(lambda part: (len(part), cut_chunks(part)), batch.column("text")):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(text_of + done)), pa.array(starts), pa.array(ends), pa.array(digests.view(np.int64))], names=["doc_id", "start_byte", "end_byte", "digest"])
            done += n


def find_repeated_passages(docs: DataFrame, least_bytes: int = LEAST_REPEATED) -> DataFrame:
    """The passages that documents of ``docs`` (doc_id, text) share with others.

    One row per passage and document: ``doc_id``, ``start_byte`` and ``end_byte`` in its UTF-8
    text, ``first_doc_id``, the smallest doc_id that holds the passage's beginning, and
    ``is_first``, whether that is this document, whose passage a deduplicated corpus keeps.
    Repeats inside one document only don't count. Null or empty texts and rows without a
    doc_id have no passages; rows that repeat a doc_id count as one document.
    """
    chunks = saved(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_chunk_batches, "doc_id long, start_byte long, end_byte long, digest long"), "chunks")
    owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    # A plain scan on both sides, so that Spark can split a chunk that very many documents hold.
    repeated = saved(owners.where("first_doc_id < last_doc_id").drop("last_doc_id"), "repeated-chunks")
    found = chunks.join(repeated, "digest").drop("digest").distinct()
    in_text = Window.partitionBy("doc_id").orderBy("start_byte", "end_byte")
    begins = F.coalesce(F.col("start_byte") != F.lag("end_byte").over(in_text), F.lit(True))
    runs = found.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_text))
    passages = runs.groupBy("doc_id", "run").agg(F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte"), F.min_by("first_doc_id", "start_byte").alias("first_doc_id"))
    long_enough = passages.where(F.col("end_byte") - F.col("start_byte") >= least_bytes).drop("run")
    return long_enough.withColumn("is_first", F.col("doc_id") == F.col("first_doc_id"))
