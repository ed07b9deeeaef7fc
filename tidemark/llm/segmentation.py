"""Sampled segmentations of whole texts into the pieces of a SentencePiece model, and back.

A text has many segmentations. Each gets a probability from the weights of its pieces, and a
random Gumbel value added to its log probability; the segmentations of the largest sums are a
sample without replacement. The search for them is best-first over prefixes: the best
completion of a prefix inherits its value, and every piece left aside on the way opens a
prefix of its own whose value is drawn below that. The next sample completes the best of
these. Random numbers depend on the row's key and the place in its text alone, so a repeated
task or another partitioning gives the same samples.

Pieces never reach over the start of a word, so the lattice of pieces is built once for each
distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.shared import slices
from tidemark.llm.words import Words, flat_bytes, mix

SAMPLES = 2
# A piece's weight falls with its rank in the vocabulary, as word frequencies do.
RANK_SHIFT = 2.7
BYTE_WEIGHT = 1e-4
# Longer words, such as whole sentences without spaces, need logarithms for their weights.
LONG_WORD = 120
# Every segmentation covers the same bytes, so a factor for each byte changes nothing but
# keeps the sums within the range of floating-point numbers.
PER_BYTE = 8.0
# Text that is segmented at once; its lattice takes a few hundred times its room, and a
# process keeps much of what it once held.
SLICE_BYTES = 1 << 18
# The random numbers used have 53 bits, which bounds the Gumbel values made of them.
LARGEST_GUMBEL = 38.0
# The best prefixes left aside are nearly always within this of the path they leave.
NEAR_BEST = 10.0

_SPACE = 32
_SAMPLES = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double"


@dataclass
class Pieces:
    """A prefix tree of the pieces, with a space where they have the mark for it."""

    children: np.ndarray  # node and byte to node, 0 for none
    inner: np.ndarray  # whether a node other than the root has children
    piece: np.ndarray  # node to piece id, -1 for none
    weight: np.ndarray  # by piece id
    byte_ids: np.ndarray


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    nodes, piece_of, byte_ids = {}, {}, np.zeros(256, np.int64)
    for i in range(size):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            node = 0
            for byte in model.id_to_piece(i).replace("▁", " ").encode():
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            piece_of[node] = i
    children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
    at = np.array(list(nodes), np.int64).reshape(-1, 2)
    children[at[:, 0], at[:, 1]] = list(nodes.values())
    inner = children.any(axis=1)
    inner[0] = False
    piece = np.full(len(nodes) + 1, -1, np.int32)
    piece[list(piece_of)] = list(piece_of.values())
    rank = np.array([max(0.0, -model.get_score(i)) for i in range(size)])
    return Pieces(children, inner, piece, 1 / (rank + RANK_SHIFT), byte_ids)


@dataclass
class Lattice:
    """Edges by start position: where each ends, its piece, and its share of what follows."""

    first: np.ndarray  # position p has the edges first[p] to first[p + 1]
    end: np.ndarray
    piece: np.ndarray  # -1: one character as bytes
    share: np.ndarray
    total: np.ndarray  # running total of share


def _in_order(numbers: np.ndarray) -> np.ndarray:
    """The stable order of ``numbers`` from 0 on; those of 16 bits are sorted in linear time."""
    return np.argsort(numbers.astype(np.uint16) if numbers.max(initial=0) < 1 << 16 else numbers, kind="stable")


def _by_distance(left: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The order of edges by their start's distance from their word's end, and each distance's part."""
    edges = np.cumsum(np.bincount(left, minlength=1)).tolist()
    return _in_order(left), [slice(a, b) for a, b in zip(edges[:-1], edges[1:]) if a < b]


def _shares(start: np.ndarray, end: np.ndarray, stop: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """Each edge's share of what all segmentations from its start to the word's end weigh."""
    below = np.zeros(size + 1)
    order, distances = _by_distance(stop - start)
    last = end == stop
    starts, ends, lasts, value = start[order], end[order], last[order], weight[order]
    for now in distances:
        value[now] *= np.where(lasts[now], 1.0, below[ends[now]])
        np.add.at(below, starts[now], value[now])
    value[order] = value.copy()
    return value / below[start]


def _shares_of_long(start: np.ndarray, end: np.ndarray, stop: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """``_shares`` by logarithms, for words whose weights no floating-point number holds."""
    weight = np.log(weight)
    below, total = np.full(size + 1, -np.inf), np.zeros(size + 1)
    order, distances = _by_distance(stop - start)
    for now in (order[part] for part in distances):
        value = weight[now] + np.where(end[now] == stop[now], 0.0, below[end[now]])
        np.maximum.at(below, start[now], value)
        np.add.at(total, start[now], np.exp(value - below[start[now]]))
        places = np.unique(start[now])
        below[places] += np.log(total[places])
    return np.exp(weight + np.where(end == stop, 0.0, below[end]) - below[start])


def build_lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> Lattice:
    """The lattice of the words data[starts:ends], which must not overlap."""
    lengths = ends - starts
    position = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    stop = np.repeat(ends, lengths)
    begins = (data[position] & 0xC0) != 0x80
    position, stop = position[begins], stop[begins]
    width = 1 + (data[position] >= 0xC0).astype(np.int64) + (data[position] >= 0xE0) + (data[position] >= 0xF0)
    width = np.minimum(width, stop - position)
    # Edges by their length in bytes, and those of each length by position.
    found, depth, node, at, limit = [], 0, np.zeros(len(position), np.int64), position, stop
    children = pieces.children.ravel()
    while len(at):
        node = children[node * 256 + data[at + depth]]
        depth += 1
        piece = pieces.piece[node]
        ready = np.flatnonzero(piece >= 0)
        found.append((at[ready], piece[ready]))
        more = np.flatnonzero(pieces.inner[node] & (at + depth < limit))
        node, at, limit = node[more].astype(np.int64), at[more], limit[more]
    # Characters that are no piece themselves are spelled in bytes.
    size = len(data) + 1
    single, one, end_of = np.zeros(size, bool), np.zeros(size, np.int64), np.zeros(size, np.int64)
    one[position], end_of[position] = width, stop
    for length, (start, _) in enumerate(found[:4], 1):
        single[start[one[start] == length]] = True
    spelled = position[~single[position]]
    # Each edge goes to the next free place of its start position, so nothing needs sorting.
    first = np.zeros(size + 1, np.int64)
    for start, _ in (*found, (spelled, None)):
        first[start + 1] += 1
    first = np.cumsum(first)
    free = first[:-1].copy()
    start = np.repeat(np.arange(size), np.diff(first))
    end, piece = np.empty(len(start), np.int64), np.full(len(start), -1, np.int32)
    for length, (begin, pieces_there) in enumerate(found, 1):
        place = free[begin]
        end[place], piece[place] = begin + length, pieces_there
        free[begin] += 1
    end[free[spelled]] = spelled + one[spelled]
    lengths_of = np.arange(max(len(found), 4) + 1)
    length = end - start
    weight = np.where(piece >= 0, pieces.weight[piece], (BYTE_WEIGHT**lengths_of)[length]) * (PER_BYTE**lengths_of)[length]

    stop_of = end_of[start]
    length_at = np.zeros(size, np.int64)
    length_at[position] = stop - np.repeat(starts, lengths)[begins]
    long = length_at[start] > LONG_WORD
    if long.any():
        share = np.empty(len(start))
        for own, shares in ((~long, _shares), (long, _shares_of_long)):
            share[own] = shares(start[own], end[own], stop_of[own], weight[own], len(data))
    else:
        share = _shares(start, end, stop_of, weight, len(data))
    order = _likeliest_first(start, share)
    share = share[order]
    return Lattice(first, end[order], piece[order], share, np.concatenate(([0.0], np.cumsum(share))))


def _likeliest_first(start: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The order of edges, sorted by ``start`` already, that puts larger shares of a start first.

    A position has few edges, so each is compared with its neighbours instead of sorting all.
    """
    place = np.arange(len(start))
    ahead, apart = np.arange(len(start) - 1), 1
    while len(ahead := ahead[start[ahead + apart] == start[ahead]]):
        swap = share[ahead + apart] > share[ahead]
        place[ahead[swap]] += 1
        place[ahead[swap] + apart] -= 1
        apart += 1
        ahead = ahead[: np.searchsorted(ahead, len(start) - apart)]
    order = np.empty(len(start), np.int64)
    order[place] = np.arange(len(start))
    return order


def _uniform(seeds: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on a seed and a place alone."""
    state = mix(seeds + np.asarray(place).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _left_aside(steps: np.ndarray, position, local, edge, before, owner, lattice, offsets, seeds, best, needed) -> tuple[np.ndarray, ...]:
    """The ``needed`` best prefixes of each text that leave its path at one of ``steps``.

    Gives the text, the value, the position where the prefix leaves, and its last edge.
    """
    low = lattice.first[local[steps]]
    count = lattice.first[local[steps] + 1] - low
    step = np.repeat(steps, count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    other = np.repeat(low, count) + nth
    aside = other != edge[step]
    step, other, nth = step[aside], other[aside], nth[aside]
    log_mass = before[step] + np.log(lattice.share[other])
    text = owner[step]
    exponential = -np.log(_uniform(seeds[text], (position[step] - offsets[text]) * 256 + nth))
    value = -np.logaddexp(-best[text], np.log(exponential) - log_mass)
    order = np.argsort(-value)
    order = order[_in_order(text[order])]
    rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    top = order[rank < needed]
    return text[top], value[top], position[step[top]], other[top]


def sample_texts(seeds: np.ndarray, texts: pa.Array, pieces: Pieces, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``samples`` distinct segmentations of each text, the largest perturbed one first.

    Each has its piece ids, its log probability, and the log of the probability that a sample
    of this size includes it.
    """
    raw, offsets = flat_bytes(texts)
    # Every text that isn't empty begins with a space, as the model expects.
    filled = np.diff(offsets) > 0
    data = np.insert(raw, offsets[:-1][filled], _SPACE)
    offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
    n = len(data)
    space = data == _SPACE
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    if not len(starts):
        return [[(np.empty(0, np.int32), 0.0, 0.0)] for _ in range(len(texts))]
    text_of = np.searchsorted(offsets, starts, "right") - 1

    padded = np.append(data, np.zeros(8, np.uint8))
    _, where, which = np.unique(Words(padded, offsets, starts, ends, offsets).hashes(), return_index=True, return_inverse=True)
    order = np.sort(where)
    lattice = build_lattice(padded[:n], starts[order], ends[order], pieces)
    # Each word is sampled on the lattice of its first occurrence, so far from itself.
    shift = starts - starts[where[which]]

    # The paths of all texts together: position in the batch, edge and word of every piece.
    best = -np.log(-np.log(_uniform(mix(seeds + np.uint64(1)), 0)))
    open_prefixes: list[list[tuple[float, int, int, int]]] = [[] for _ in range(len(texts))]
    paths: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    results: list[list[list]] = [[] for _ in range(len(texts))]
    live = np.flatnonzero(filled)
    branch_at, branch_edge, branch_path = offsets[:-1].copy(), np.full(len(texts), -1), np.full(len(texts), -1)
    for sample in range(samples):
        if not len(live):
            break
        path_seeds, aside_seeds = mix(seeds + np.uint64(2 + sample)), mix(seeds + np.uint64(1_000_000 + sample))
        active = np.zeros(len(texts), bool)
        active[live] = True
        kept = []
        for number, (position, edge, of_word) in enumerate(paths):
            owner = text_of[of_word]
            keep = active[owner] & (branch_path[owner] == number) & (position < branch_at[owner])
            kept.append((position[keep], edge[keep], of_word[keep]))
        # The rest of each text is drawn anew, all words at once, piece by piece.
        resume = branch_at.copy()
        branched = live[branch_edge[live] >= 0]
        word_at = np.searchsorted(starts, branch_at[branched], "right") - 1
        resume[branched] = lattice.end[branch_edge[branched]] + shift[word_at]
        kept.append((branch_at[branched], branch_edge[branched], word_at))
        word = np.flatnonzero(active[text_of] & (ends > resume[text_of]))
        at = np.maximum(starts[word], resume[text_of[word]])
        while len(word):
            local = at - shift[word]
            owner = text_of[word]
            draw = _uniform(path_seeds[owner], at - offsets[owner])
            low, high = lattice.first[local], lattice.first[local + 1]
            goal = lattice.total[low] + draw * (lattice.total[high] - lattice.total[low])
            # The likeliest edge comes first, so most draws end with it.
            edge = low.copy()
            moving = np.flatnonzero((lattice.total[low + 1] <= goal) & (low + 1 < high))
            while len(moving):
                edge[moving] += 1
                now = edge[moving]
                moving = moving[(lattice.total[now + 1] <= goal[moving]) & (now + 1 < high[moving])]
            kept.append((at, edge, word))
            at = lattice.end[edge] + shift[word]
            more = at < ends[word]
            word, at = word[more], at[more]
        position, edge, of_word = (np.concatenate(x) for x in zip(*kept))
        order = np.argsort(position, kind="stable")
        position, edge, of_word = position[order], edge[order], of_word[order]
        paths.append((position, edge, of_word))

        owner = text_of[of_word]
        log_share = np.log(lattice.share[edge])
        running = np.concatenate(([0.0], np.cumsum(log_share)))
        first = np.searchsorted(position, offsets)
        before = running[:-1] - running[first[owner]]
        ids, begin = _piece_ids(edge, lattice, padded, pieces)
        for text in live:
            a, b = first[text], first[text + 1]
            results[text].append([ids[begin[a] : begin[b]], running[b] - running[a]])
        # Pieces left aside from the branch on open new prefixes, drawn below the path's value. A
        # prefix's value exceeds its log probability by LARGEST_GUMBEL at most, so those far
        # down a long text can't be among the best and aren't drawn.
        needed = samples - sample + 1
        floor = best[owner] - NEAR_BEST - LARGEST_GUMBEL
        opened = position >= resume[owner]
        drawn = _left_aside(np.flatnonzero(opened & (before >= floor)), *(part := (position, position - shift[of_word], edge, before, owner, lattice, offsets, aside_seeds, best, needed)))
        worst = np.full(len(texts), np.inf)
        np.minimum.at(worst, drawn[0], drawn[1])
        short = (np.bincount(drawn[0], minlength=len(texts)) < needed) | (worst < best - NEAR_BEST)
        if (again := opened & (before < floor) & short[owner]).any():
            redrawn = _left_aside(np.flatnonzero(opened & short[owner]), *part)
            drawn = tuple(np.concatenate((a[~short[drawn[0]]], b)) for a, b in zip(drawn, redrawn))
        for text, value, place, other in zip(*(x.tolist() for x in drawn)):
            open_prefixes[text].append((value, place, other, sample))
        going = []
        for text in live:
            if open_prefixes[text]:
                open_prefixes[text].sort()
                if sample + 1 < samples:
                    best[text], branch_at[text], branch_edge[text], branch_path[text] = open_prefixes[text].pop()
                    going.append(text)
        live = np.array(going, np.int64)

    out = []
    for text, found in enumerate(results):
        # The largest value not taken is the bar that the sample had to pass.
        bar = open_prefixes[text][-1][0] if open_prefixes[text] else -np.inf
        rows = []
        for ids, log_probability in found:
            above = log_probability - bar
            log_inclusion = 0.0 if above > 5 else above if above < -30 else float(np.log(-np.expm1(-np.exp(above))))
            rows.append((ids, float(log_probability), log_inclusion))
        out.append(rows or [(np.empty(0, np.int32), 0.0, 0.0)])
    return out


def _piece_ids(edge: np.ndarray, lattice: Lattice, data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the pieces along ``edge``, and where each edge's begin and the last one's end."""
    ids = lattice.piece[edge]
    at = np.flatnonzero(ids < 0)
    start = np.searchsorted(lattice.first, edge[at], "right") - 1
    lengths = lattice.end[edge[at]] - start
    count = np.ones(len(ids), np.int64)
    count[at] = lengths
    ids = np.repeat(ids, count)
    nth = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids[ids < 0] = pieces.byte_ids[data[np.repeat(start, lengths) + nth]]
    return ids, np.concatenate(([0], np.cumsum(count)))


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """``samples`` distinct segmentations of each whole text of ``docs`` (doc_id, text).

    One row per document and sample: ``sample`` counts from 1, ``ids`` are the pieces,
    ``log_probability`` is the segmentation's own and ``log_inclusion`` that of being in a
    sample of this size. A text with fewer segmentations has fewer rows; an empty or null
    one has one without ids. Rows are seeded by doc_id (null as 0), so copies with different
    ids differ. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = part.column("doc_id")
                seeds = mix(ids.fill_null(0).to_numpy().astype(np.uint64))
                found = sample_texts(seeds, part.column("text"), pieces, samples)
                rows = [row for own in found for row in own]
                sizes = np.array([len(own) for own in found])
                lengths = np.concatenate(([0], np.cumsum([len(row[0]) for row in rows]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                        pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]), pa.int32()),
                        pa.ListArray.from_arrays(lengths, pa.array(np.concatenate([row[0] for row in rows]), pa.int32())),
                        pa.array([row[1] for row in rows], pa.float64()),
                        pa.array([row[2] for row in rows], pa.float64()),
                    ],
                    names=["doc_id", "sample", "ids", "log_probability", "log_inclusion"],
                )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, _SAMPLES)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text``, what its ``ids`` spell; null where they are null."""

    def decode(ids: pa.Array) -> pa.Array:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        return pa.array([None if row is None else model.decode(row) for row in ids.to_pylist()], pa.string())

    # The wrapper's annotations tell Spark that whole Arrow arrays go in and out.
    return encoded.withColumn("text", F.arrow_udf(decode, StringType())("ids"))
