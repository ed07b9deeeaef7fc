"""Token ids as length-delimited binary records, with an index of offsets for shuffled reads.

A shard is a pair of files. The data file holds one record per document:

    length     uint64   bytes of the payload
    checksum   uint32   masked CRC-32 of the eight length bytes
    payload    length   the token ids, little-endian, ``id_bytes`` (2 or 4) bytes each
    checksum   uint32   masked CRC-32 of the payload

The index file holds one entry of three int64 per record: the document's id, the record's
offset in the data file and its number of ids. A reader that wants documents in random
order seeks by the index; one that streams needs the data file alone.

A CRC is masked (rotated right by 15 bits, plus a constant) because CRCs of data that
itself holds CRCs are weak. All numbers are little-endian.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import filesystem_uri, saved, slices, work_folder

MASK_DELTA = 0xA282EAD8
END_ID = 0
# Bytes of a data file after which a task starts the next shard.
SHARD_BYTES = 256 << 20
# Text given to the tokenizer at once, and words whose ids a worker remembers.
SLICE_BYTES = 2 << 20
CACHED_BYTES = 16 << 20
# Words that the tokenizer gets as one text; it takes longer for each word of a longer text.
WORDS_AT_ONCE = 50

# How a byte-level vocabulary writes a space.
SPACE = "\u0120"

NULL_ID = -(1 << 63)
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
MANIFEST = "task int, part int, path string, id_bytes int, records long, tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; raises ValueError where a checksum or length fails."""
    (length, length_crc) = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if masked_crc(record[:8]) != length_crc or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library, word by word.

    Such a tokenizer never joins a non-space character to a space that follows it, so a text
    may be cut before each such space, and every distinct word is encoded once and
    remembered. The ids equal those of the whole text. A text that spells a special token, which
    the library finds before it looks at words, is encoded whole.
    """

    # A space inside a longer run of white space: there the run decides the tokens.
    inner_space = re.compile(r" (?<=\s )(?=\s|\Z)")
    before_space = re.compile(r"(?<=\S)(?= )")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.end = np.array([END_ID], self.dtype).tobytes()
        # Tokens that begin with a space; among words, each has one, its first.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.words: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}
        self.cached = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn_words(self, words: set[str]) -> None:
        """Remember the ids of ``words``, each with a space before it."""
        new = [w for w in words if w not in self.words]
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start : start + WORDS_AT_ONCE]
            ids = self._ids(" " + " ".join(some))
            starts = (np.flatnonzero(self.spaced[ids]) * ids.itemsize).tolist()
            raw = ids.tobytes()
            self.words.update(zip(some, (raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)]))))
            self.cached += len(raw) + sum(map(len, some))

    def _learn_others(self, pieces: set[str]) -> None:
        for piece in pieces.difference(self.others):
            self.others[piece] = self._ids(piece).tobytes()
            self.cached += len(piece) + len(self.others[piece])

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as bytes."""
        if self.cached > CACHED_BYTES:
            self.words, self.others, self.cached = {}, {}, 0
        spaced, heads = [], []
        for text in texts:
            if self.special.search(text):
                spaced.append(())
                heads.append((text,))
            elif self.inner_space.search(text):
                spaced.append(())
                heads.append(self.before_space.split(text))
            else:
                head, *words = text.split(" ")
                spaced.append(words)
                heads.append((head,))
        self._learn_words(set().union(*spaced))
        self._learn_others(set().union(*heads))
        word, other = self.words.__getitem__, self.others.__getitem__
        return [b"".join((*map(other, h), *map(word, w), self.end)) for h, w in zip(heads, spaced)]


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> ByteLevelEncoder:
    """The worker's encoder: tasks that run in it one after another share the words it knows."""
    return ByteLevelEncoder(tokenizer_file)


class _Shard:
    """One data file and its index while a task writes them."""

    def __init__(self, folder: str, task: int, part: int):
        self.task, self.part = task, part
        # The name is new for each attempt, so a repeated task never touches files in use.
        self.path = f"{folder}/{task:06d}-{part:04d}-{uuid.uuid4().hex}"
        self.files, base = fs.FileSystem.from_uri(filesystem_uri(folder))
        self.files.create_dir(base, recursive=True)
        self.name = f"{base}/{self.path.rpartition('/')[2]}"
        self.data = self.files.open_output_stream(self.name + ".records")
        self.size, self.tokens = 0, 0
        # Numbers of the index, three for each record.
        self.index = array("q")

    def add(self, doc_ids: list[int | None], payloads: list[bytes], id_bytes: int) -> None:
        records = [frame(p) for p in payloads]
        self.data.write(b"".join(records))
        for doc_id, payload, record in zip(doc_ids, payloads, records):
            n = len(payload) // id_bytes
            self.index.extend((NULL_ID if doc_id is None else doc_id, self.size, n))
            self.size += len(record)
            self.tokens += n

    def close(self, id_bytes: int) -> pa.RecordBatch:
        self.data.close()
        with self.files.open_output_stream(self.name + ".index") as out:
            out.write(np.array(self.index, "<i8").tobytes())
        row = {"task": self.task, "part": self.part, "path": self.path, "id_bytes": id_bytes, "records": len(self.index) // 3, "tokens": self.tokens}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([("task", pa.int32()), ("part", pa.int32()), ("path", pa.string()), ("id_bytes", pa.int32()), ("records", pa.int64()), ("tokens", pa.int64())]))


def _writer(folder: str, tokenizer_file: str, shard_bytes: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, task = None, None, TaskContext.get().partitionId()
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                encode = encode or load_encoder(tokenizer_file)
                id_bytes = len(encode.end)
                if shard and shard.size >= shard_bytes:
                    yield shard.close(id_bytes)
                    shard = _Shard(folder, task, shard.part + 1)
                shard = shard or _Shard(folder, task, 0)
                shard.add(rows.column("doc_id").to_pylist(), encode(rows.column("text").to_pylist()), id_bytes)
        if shard:
            yield shard.close(len(encode.end))

    return write


def write_token_records(docs: DataFrame, tokenizer_file: str, folder: str | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their ids as records in ascending doc_id order.

    Each document's ids end with id 0. A null text counts as empty, a null doc_id comes first,
    rows with one doc_id are ordered by a hash of their text, and other columns are ignored.
    An empty table gives no shards.

    Returns the manifest, one row per shard: its path without suffix, its counts, and
    ``first_token``, the number of ids in all shards before it. Only files that the manifest
    names count; a lost task may leave others behind. ``folder`` must be one that all
    executors reach by pyarrow's file systems; the session's shared folder by default.
    """
    folder = folder or work_folder(docs.sparkSession, "token-records")
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    # Writing the manifest runs the job once and fixes which attempt's files are in use.
    manifest = saved(ordered.mapInArrow(_writer(folder, tokenizer_file, shard_bytes), MANIFEST), "token-manifest")
    # One row per shard of up to shard_bytes: few enough to be summed in one task.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        files, name = fs.FileSystem.from_uri(filesystem_uri(shard["path"]))
        with files.open_input_stream(name + ".index") as stream:
            index = np.frombuffer(stream.read(), INDEX_ENTRY)
        start = shard["first_token"] + np.concatenate(([0], np.cumsum(index["n_tokens"])))[:-1]
        with files.open_input_stream(name + ".records", buffer_size=1 << 20) as stream:
            for at in range(0, len(index), 1000):
                ids, rows = [], index[at : at + 1000]
                for n in rows["n_tokens"].tolist():
                    payload = unframe(stream.read(16 + n * shard["id_bytes"]))
                    ids.append(np.frombuffer(payload, f"<u{shard['id_bytes']}").astype("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows["doc_id"], mask=rows["doc_id"] == NULL_ID),
                        pa.array(start[at : at + 1000]),
                        pa.array(rows["n_tokens"]),
                        pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )


def read_record_digests(manifest: DataFrame) -> DataFrame:
    """Read every record that ``manifest`` names and describe it, one row per document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own, and
    ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    A damaged record fails the job.
    """
    shards = max(1, manifest.count())
    return manifest.repartition(shards).mapInArrow(_read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")
