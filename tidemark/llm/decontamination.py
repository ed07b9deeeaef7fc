"""Benchmark decontamination: size-partitioned MinHash containment search, then exact containment.

A test item is short and a document may be very long, so their sets of word shingles are too
unlike for MinHash. Both are therefore brought to one scale. Items are partitioned by size
into classes, each up to twice the one before. For every class, a document is cut into blocks
as long as the class's largest item, so wherever an item stands, two neighbouring blocks hold
it, and it makes up a fair share of them. A block that has a MinHash value in common with an
item proposes it; the item's full set against the whole document's decides. Items of a few
shingles give samples nothing to work with: any of their shingles proposes them, and items
shorter than a shingle are looked up as runs of their own number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.llm.words import ALPHANUMERIC, by_slices, find_words, mix, shingles

SHINGLE_WORDS = 5
# Least share of an item's shingles that a document must hold.
LEAST_CONTAINED = 0.75
# Even an item of the least size and share in its class is missed once in ten thousand times.
SAMPLES = 48
SMALLEST_CLASS = 16
# Items of up to so many shingles are proposed by each of them.
FEW_SHINGLES = 8
# Items that one pass over the documents looks for; more take several passes.
ITEMS_PER_PASS = 20_000

_FACTORS = mix(np.arange(1001, 1001 + SAMPLES, dtype=np.uint64)) | np.uint64(1)
_FILTER_BITS = np.uint64(20)


def _first_bits(keys: np.ndarray) -> np.ndarray:
    return keys >> (np.uint64(64) - _FILTER_BITS)


@dataclass
class Lookup:
    """Keys of items, with a table of the keys' first bits that settles most searches."""

    keys: np.ndarray
    items: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, items: np.ndarray) -> Lookup:
        order = np.argsort(keys)
        table = np.zeros(1 << int(_FILTER_BITS), bool)
        table[_first_bits(keys)] = True
        return cls(keys[order], items[order], table)

    def find(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``seen`` and the items whose keys stand there."""
        maybe = np.flatnonzero(self.table[_first_bits(seen)])
        low, high = np.searchsorted(self.keys, seen[maybe]), np.searchsorted(self.keys, seen[maybe], "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(maybe, count), self.items[at]


@dataclass
class ItemIndex:
    """Test items by size class: MinHash values, and the items each belongs to."""

    ids: list[int | None]
    sets: list[np.ndarray]
    # By number of words: runs of so many that are whole items, or shingles of small ones.
    exact: list[tuple[int, Lookup]]
    # By class size: MinHash values.
    classes: list[tuple[int, Lookup]]


def index_items(ids: list[int | None], texts: list[str | None]) -> ItemIndex:
    """An index of items; those without words can't be found."""
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    hashes = words.hashes()
    values, first = shingles(hashes, words.first, SHINGLE_WORDS)
    sets = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]
    exact = []
    for size in range(1, SHINGLE_WORDS):
        own = np.flatnonzero(words.counts == size)
        if len(own):
            runs, at = shingles(hashes, words.first, size)
            exact.append((size, Lookup.of(runs[at[own]], own)))
    few = [i for i, own in enumerate(sets) if 0 < len(own) <= FEW_SHINGLES and words.counts[i] >= SHINGLE_WORDS]
    if few:
        exact.append((SHINGLE_WORDS, Lookup.of(np.concatenate([sets[i] for i in few]), np.repeat(few, [len(sets[i]) for i in few]))))
    by_class: dict[int, list[int]] = {}
    for item, own in enumerate(sets):
        if len(own) > FEW_SHINGLES:
            by_class.setdefault(max(SMALLEST_CLASS, 1 << (len(own) - 1).bit_length()), []).append(item)
    classes = []
    for size, items in sorted(by_class.items()):
        keys = np.array([(sets[i] * factor).min() for i in items for factor in _FACTORS], np.uint64)
        keys = mix(keys + np.tile(np.arange(SAMPLES, dtype=np.uint64), len(items)))
        classes.append((size, Lookup.of(keys, np.repeat(items, SAMPLES))))
    return ItemIndex(ids, sets, exact, classes)


def find_items(texts: pa.Array, index: ItemIndex, least: float) -> list[tuple[int, int, int]]:
    """Each text and item whose containment reaches ``least``, and the shingles they share."""
    words = find_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    values, first = shingles(hashes, words.first, SHINGLE_WORDS)
    if not len(values):
        return []
    whole: set[tuple[int, int]] = set()
    proposed: set[tuple[int, int]] = set()
    for size, lookup in index.exact:
        runs, starts = (values, first) if size == SHINGLE_WORDS else shingles(hashes, words.first, size)
        at, items = lookup.find(runs)
        pairs = zip((np.searchsorted(starts, at, "right") - 1).tolist(), items.tolist())
        (proposed if size == SHINGLE_WORDS else whole).update(pairs)
    counts = np.diff(first)
    scaled = [values * factor for factor in _FACTORS]
    for size, lookup in index.classes:
        blocks = -(-counts // size)
        starts = np.concatenate(([0], np.cumsum(blocks)))
        text_of = np.repeat(np.arange(len(counts)), blocks)
        begins = first[text_of] + (np.arange(starts[-1]) - starts[text_of]) * size
        for k, column in enumerate(scaled):
            at, items = lookup.find(mix(np.minimum.reduceat(column, begins) + np.uint64(k)))
            proposed.update(zip(text_of[at].tolist(), items.tolist()))
    found, text, own = [(text, item, 1) for text, item in whole], -1, None
    for candidate, item in sorted(proposed):
        if candidate != text:
            text, own = candidate, np.unique(values[first[candidate] : first[candidate + 1]])
        shared = len(np.intersect1d(own, index.sets[item], assume_unique=True))
        if shared >= least * len(index.sets[item]):
            found.append((text, item, shared))
    return found


def _item_indexes(items: DataFrame, per_pass: int) -> Iterator[ItemIndex]:
    """The items in parts of about ``per_pass``, each small enough to be sent to all tasks."""
    items = items.select("item_id", "text").distinct()
    parts = -(-items.count() // per_pass)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield index_items([r.item_id for r in rows], [r.text for r in rows])


def find_contamination(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The test items that documents contain: doc_id, item_id, contained (share), n_shared.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Words
    are runs of letters and digits, with A-Z lower-cased. Null or empty texts contain nothing
    and are contained in nothing; an item shorter than a shingle is found wherever its words
    stand in a row. Clean documents have no row; repeated rows of docs have one each.
    """
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, contained double, n_shared long")
    for index in _item_indexes(items, per_pass):
        shared_index = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=shared_index) -> Iterator[pa.RecordBatch]:
            items = sent.value
            for batch in batches:
                ids, done = batch.column("doc_id").to_pylist(), 0
                for n, found in by_slices(lambda part: (len(part), find_items(part, items, least)), batch.column("text")):
                    rows = [(ids[done + text], items.ids[item], shared / len(items.sets[item]), shared) for text, item, shared in found]
                    done += n
                    columns = list(zip(*rows)) or [[], [], [], []]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))], names=["doc_id", "item_id", "contained", "n_shared"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search, result.schema))
    return result


def without_contamination(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``docs`` without the rows whose text contains a test item; all columns stay."""
    for index in _item_indexes(items, per_pass):
        shared_index = docs.sparkSession.sparkContext.broadcast(index)

        def contaminated(texts: pa.Array, sent=shared_index) -> pa.Array:
            flags = []
            for n, found in by_slices(lambda part: (len(part), find_items(part, sent.value, least)), texts):
                hit = {text for text, _, _ in found}
                flags.extend(i in hit for i in range(n))
            return pa.array(flags, pa.bool_())

        def check(texts: pa.Array) -> pa.Array:
            return contaminated(texts)

        docs = docs.where(~F.arrow_udf(check, BooleanType())("text"))
    return docs
