"""Cleans a corpus and encodes it: each stage works on all that the one before kept.

``run`` writes every stage's result to the session's shared folder and reads it again, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import without_contamination
from tidemark.llm.queries import table, tokenizer_file
from tidemark.llm.secret_scan import redact_secrets
from tidemark.llm.segmentation import sample_segmentations
from tidemark.llm.shared import saved
from tidemark.llm.text_neardup import find_near_duplicates
from tidemark.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model fitted on the folder's labels does not call toxic."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest doc_id.

    Rows without a doc_id or without words stay. Of rows that repeat a doc_id and its text one
    stays; different texts under one doc_id are judged apart.
    """
    found = find_near_duplicates(docs)
    key = ["doc_id", "_text_hash"]
    named = found.where("doc_id IS NOT NULL").withColumnRenamed("text_hash", "_text_hash")
    copies = saved(named.where("NOT kept").select(*key).distinct(), "dropped-copies")
    repeated = saved(named.where("kept").groupBy(*key).count().where("count > 1").select(*key), "repeated-rows")
    left = docs.withColumn("_text_hash", F.xxhash64("text")).join(copies, key, "left_anti")
    # Only rows that are there more than once need a shuffle.
    once = left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates(key))
    return once.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no item of the folder's benchmark."""
    return without_contamination(docs, table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced and ``n_chars`` counted anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document into pieces."""
    return sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
