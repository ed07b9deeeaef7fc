"""The dataset manifest, vector codes and word tokens, compared with plain Python."""

from __future__ import annotations

import array
import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.merkle import build_manifest, fold, leaf_digest, siblings_digest
from tidemark.llm.vector_codes import codebooks_digest, compress_vectors, with_label_errors
from tidemark.llm.word_bpe import WordBpe, decode_words, encode_words

DOCS = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_manifest(rows):
    """Leaf, source root, root and checksum of the siblings by (source, doc_id, leaf)."""

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4])))

    def build(level):
        levels = [level]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
        return levels

    def siblings(levels, at):
        found = ""
        for level in levels[:-1]:
            run = at - at % 3
            found += "".join(d for i, d in enumerate(level[run : run + 3], run) if i != at)
            at //= 3
        return found

    sources = defaultdict(set)
    for row in rows:
        sources[row[1]].add((row[0] is not None, row[0] or 0, leaf(row)))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: build([d for *_, d in sorted(sources[s])]) for s in ordered}
    top = build([trees[s][-1][0] for s in ordered])
    return {
        (s, doc_id if known else None, digest): (trees[s][-1][0], top[-1][0], sha(siblings(trees[s], i) + siblings(top, k)))
        for k, s in enumerate(ordered)
        for i, (known, doc_id, digest) in enumerate(sorted(sources[s]))
    }


ODD_DOCS = [
    (5, "b", "en", 3, "two\nlines", "x"),
    (-40_000, "b", None, None, None, "x"),
    (-3, "b", "en", 3, "", "x"),
    (-4, "b", "en", 3, "é" * 40_000, "x"),
    (1 << 40, "b", "en", 3, "far", "x"),
    (7, None, "en", 3, "no source", None),
    (8, "", "en", 3, "empty source", None),
    (9, "Ω", "en", 3, "alone in its source", None),
]
REPEATED = [(5, "b", "en", 3, "two\nlines", "x"), (5, "b", "en", 3, "another text", "x"), (None, "b", "en", 3, "no id", "x")]


@pytest.mark.parametrize("rows", [ODD_DOCS, ODD_DOCS + REPEATED], ids=["distinct ids", "repeated ids"])
def test_manifest_equals_plain_trees(spark, rows):
    found = build_manifest(spark.createDataFrame(rows, DOCS)).select("*", siblings_digest(F.col("proof")).alias("siblings"), fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    expected = expected_manifest(rows)
    assert len(found) == len(expected)
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, r.siblings) for r in found} == expected
    assert all(r.folded == r.root for r in found)


def test_manifest_of_trees_deeper_than_one_array(spark):
    # Two sources that share the ids, one of them much larger.
    rows = spark.range(30_000).select((F.col("id") * 7 - 50_000).alias("doc_id"), F.when(F.col("id") % 10 > 0, "large").otherwise("small").alias("source"), F.lit("en").alias("lang"), F.lit(1).cast("long").alias("n_chars"), F.col("id").cast("string").alias("text"))
    changed = F.concat("text", F.lit("!"))
    found = build_manifest(rows, {"changed": leaf_digest({"text": changed})}).select("*", siblings_digest(F.col("proof")).alias("siblings"), fold(F.col("changed"), F.col("proof")).alias("folded")).collect()
    expected = expected_manifest([tuple(r) for r in rows.collect()])
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, r.siblings) for r in found} == expected
    assert not any(r.folded == r.root for r in found)


def test_manifest_of_nothing(spark):
    assert build_manifest(spark.createDataFrame([], DOCS), {"changed": leaf_digest()}).columns == ["doc_id", "source", "leaf", "subroot", "root", "proof", "changed"]
    assert build_manifest(spark.createDataFrame([], DOCS)).count() == 0


def expected_codes(rows, parts, entries):
    rows = [r for r in rows if r[1] and all(v is not None and np.isfinite(v) for v in r[1])]
    values = np.floor(np.array([r[1] for r in rows], float) * 256).astype(int).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    books = values[first].transpose(1, 0, 2).copy()
    for step in range(3):
        gaps = ((values.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        nearest = gaps.argmin(2)
        for part, entry in np.ndindex(*books.shape[:2]) if step < 2 else ():
            own = values[nearest[part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(0) // len(own)
    errors = gaps.min(2).sum(0)
    by_label = defaultdict(int)
    for row, error in zip(rows, errors):
        by_label[row[2]] += int(error)
    return {r[0]: (bytes(nearest[:, i].tolist()).hex(), int(errors[i]), by_label[r[2]]) for i, r in enumerate(rows)}, books


@pytest.mark.parametrize("count", [5, 9_000])
def test_vector_codes_equal_brute_force(spark, count):
    draw = np.random.default_rng(3)
    # Coarse values, so that ties are common, and one group that holds a third of all rows.
    vectors = np.round(draw.normal(size=(count, 16)), 1)
    vectors[: count // 3] = vectors[0]
    rows = [(i * 3, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [], 1), (4, [None] * 16, 1), (5, [float("nan")] * 16, 1), (7, [float("inf")] * 16, None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("mine")).repartition(3)
    codes, codebooks = compress_vectors(frame, parts=4)
    expected, books = expected_codes(rows, 4, 64)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in with_label_errors(codes).collect()} == expected
    assert (codebooks == books).all() and codebooks_digest(codebooks) == sha(",".join(map(str, books.ravel())))


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    # Lengths that parts don't divide, another length, a repeated row, a row without id, huge values.
    rows = [(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (2, [1.0], 1), (None, [3e38, -3e38, 0.0], None)]
    codes, codebooks = compress_vectors(spark.createDataFrame(rows, schema), parts=2, rounds=0)
    found = codes.collect()
    assert codebooks.shape == (2, 1, 2)
    assert sorted((r.vec_id or 0, r.code, r.error == 0) for r in found) == [(0, "0000", False), (1, "0000", True), (1, "0000", True)]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokens_equal_the_library(word_file):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(word_file), WordBpe(word_file)
    draw = np.random.default_rng(1)
    signs = list("aaaabcdefghijlmnorstéüñΣİ'-=.,!#*/0123½中 \n\t́\x1c　")
    # Made-up texts of random signs, then odd ones.
    texts = ["".join(draw.choice(signs, size)) for size in draw.integers(0, 300, 2000)]
    texts += ["a<|endoftext|>b <|startoftext|><|endoftext|>", "<|endoftext|", "x" * 20_000, "-=" * 500, "don't I'll'sabc '''s", "", "\r\n\t", "\U0001f600\U0001f468‍\U0001f469"]
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert array.array("I", ids).tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_word_tokens_of_tables(spark, word_file):
    rows = [(1, "Some words, some words"), (2, None), (3, ""), (None, "no id"), (1, "Some words, some words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("mine"))
    encoded = encode_words(docs, word_file)
    found = encoded.orderBy("doc_id", "decoded").collect()
    assert [(r.doc_id, r.decoded) for r in found] == [(None, "no</w> id</w>"), (1, "some</w> words</w> ,</w> some</w> words</w>"), (1, "some</w> words</w> ,</w> some</w> words</w>"), (2, ""), (3, "")]
    assert sorted(r.decoded for r in decode_words(encoded, word_file).collect()) == sorted(r.decoded for r in found)
    assert encode_words(docs.limit(0), word_file).count() == 0
