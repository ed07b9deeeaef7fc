"""The operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunk_dedup import find_repeated_passages
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.merkle import build_manifest, fold, leaf_digest, siblings_digest
from tidemark.llm.secret_scan import scan_secrets
from tidemark.llm.segmentation import sample_segmentations
from tidemark.llm.text_neardup import find_near_duplicates
from tidemark.llm.token_records import read_record_digests, write_token_records
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.vector_codes import codebooks_digest, compress_vectors, with_label_errors
from tidemark.llm.vector_neardup import find_near_vectors
from tidemark.llm.word_bpe import encode_words


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as records of token ids, read back: place, length and checksum of each."""
    return read_record_digests(write_token_records(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a third, by its id's checksum, teaches nothing."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages that documents share."""
    return find_repeated_passages(table(spark, sf_dir, "documents"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return find_near_vectors(table(spark, sf_dir, "embeddings"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return find_near_duplicates(table(spark, sf_dir, "documents"))


def segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return sample_segmentations(table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets that every document holds."""
    return scan_secrets(table(spark, sf_dir, "documents"))


def manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, used to check a copy that lost the line breaks of half of them."""
    lost = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    copied = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = build_manifest(table(spark, sf_dir, "documents"), {"copied_leaf": leaf_digest({"text": copied})})
    folded = checked.withColumns({"proof_sha256": siblings_digest(F.col("proof")), "folded_root": fold(F.col("copied_leaf"), F.col("proof"))})
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, with its error and its label's."""
    codes, codebooks = compress_vectors(table(spark, sf_dir, "embeddings"))
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document and the text they stand for, as counts and checksums."""
    encoded = encode_words(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
