"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are densities of abusive words (a given list, and word beginnings
learned from labelled texts), how many of these stand near a word for "you", and the shares
of capitals, punctuation and disguised words. Scores depend on the text alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import saved
from tidemark.llm.words import ALPHANUMERIC, LOWER, Words, by_slices, find_words, flat_bytes

# Insults, as whole words.
INSULTS = ("idiot", "idiots", "moron", "morons", "stupid", "scum", "trash", "loser", "losers", "clown", "clowns", "worthless", "pathetic", "disgusting", "dumb", "imbecile", "vermin", "filth")
SECOND_PERSON = ("you", "your", "youre", "yours", "u", "ur", "du", "dich", "dir", "dein", "ihr", "tu", "te", "toi", "ton", "vous", "votre", "usted", "tus")
# Digits that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

# Labelled rows that a model is fitted on, about; more would not change a model this small.
MAX_LABELLED = 20_000
# Learned word beginnings: their lengths in bytes, how many at most, and the evidence for each:
# the share of its texts that are toxic, and minus the log of the odds that chance explains it.
BEGINNINGS = (4, 5, 6)
MAX_LEARNED = 2_000
LEAST_PURITY = 0.8
LEAST_EVIDENCE = 14.0
# Words between an insult and a word for "you" that count as near.
NEAR = 5
TOXIC_AT = 0.7
TREE_DEPTH = 3
# Text scored at once.
SLICE_BYTES = 2 << 20
FEATURES = ("insults", "learned", "any_hit", "near_you", "disguised", "capitals", "punctuation", "exclamations", "log_words")

_UNDISGUISE = LOWER.copy()
for _digit, _letter in DISGUISES.items():
    _UNDISGUISE[ord(_digit)] = ord(_letter)
_B = np.arange(256)
_CAPITAL = (_B >= 65) & (_B <= 90)
_LETTER = (LOWER >= 97) & (LOWER <= 122)
_DIGIT = (_B >= 48) & (_B <= 57)
_PUNCTUATION = (_B > 32) & (_B < 127) & ~_LETTER & ~_DIGIT


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    return np.unique(find_words(pa.array([" ".join(words)]), ALPHANUMERIC).hashes())


def _beginnings(words: Words, length: int) -> np.ndarray:
    """Each word's first ``length`` bytes with the length in the top byte; 0 for shorter words."""
    keys = words.heads(length) | np.uint64(length << 56)
    keys[words.ends - words.starts < length] = 0
    return keys


def _contains(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)] == values


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def text_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; all zero for an empty or null one."""
    words = find_words(texts, ALPHANUMERIC)
    plain = find_words(texts, ALPHANUMERIC, _UNDISGUISE)
    insults = _word_hashes(INSULTS)
    hit, hidden = _contains(words.hashes(), insults), _contains(plain.hashes(), insults)
    known = np.zeros(len(words.starts), bool)
    for length in BEGINNINGS:
        known |= _contains(_beginnings(plain, length), learned)
    you = np.flatnonzero(_contains(words.hashes(), _word_hashes(SECOND_PERSON)))
    marked = np.flatnonzero(hidden | known)
    near = np.zeros(len(words.starts), bool)
    if len(you) and len(marked):
        text_of = np.searchsorted(words.first, np.arange(len(words.starts)), "right")
        at = np.searchsorted(you, marked)
        for other in (you[np.minimum(at, len(you) - 1)], you[np.maximum(at - 1, 0)]):
            near[marked] |= (np.abs(other - marked) <= NEAR) & (text_of[other] == text_of[marked])
    original, offsets = flat_bytes(texts)
    n_words, n_bytes = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    hits = _sums(hidden | known, words.first)
    return np.column_stack(
        [
            _sums(hit, words.first) / n_words,
            _sums(known, words.first) / n_words,
            np.minimum(hits, 3),
            _sums(near, words.first) / n_words,
            _sums(hidden & ~hit, words.first) / n_words,
            _sums(_CAPITAL[original], offsets) / n_bytes,
            _sums(_PUNCTUATION[original], offsets) / n_bytes,
            _sums(original == ord("!"), offsets) / n_bytes,
            np.log1p(words.counts),
        ]
    ).astype(np.float64)


def _features_udf(learned: np.ndarray):
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(by_slices(lambda part: text_features(part, learned), texts) or [np.empty((0, len(FEATURES)))])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES), pa.array(rows.ravel()))

    return features


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word beginning of a batch, the numbers of texts and of toxic texts that have it."""
    for batch in batches:
        toxic = np.array(batch.column("toxic").to_pylist(), bool)
        done = 0
        for words in by_slices(lambda part: find_words(part, ALPHANUMERIC, _UNDISGUISE), batch.column("text")):
            text_of = np.repeat(np.arange(len(words.counts)), words.counts)
            own = toxic[done : done + len(words.counts)]
            done += len(words.counts)
            for length in BEGINNINGS:
                pairs = np.unique(np.column_stack([_beginnings(words, length), text_of.astype(np.uint64)]), axis=0)
                pairs = pairs[pairs[:, 0] > 0]
                keys, which = np.unique(pairs[:, 0], return_inverse=True)
                bad = np.bincount(which, own[pairs[:, 1].astype(np.int64)], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(np.bincount(which, minlength=len(keys))), pa.array(bad)], names=["beginning", "texts", "toxic"])


def learn_beginnings(labelled: DataFrame, toxic_share: float) -> np.ndarray:
    """Word beginnings that occur in toxic texts far more often than chance explains."""
    counts = labelled.select("text", "toxic").mapInArrow(_count_beginnings, "beginning long, texts long, toxic long").groupBy("beginning").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    evidence = F.col("toxic") * -math.log(toxic_share)
    found = counts.where((F.col("toxic") >= LEAST_PURITY * F.col("texts")) & (evidence >= LEAST_EVIDENCE)).orderBy(F.desc("toxic"), "beginning").limit(MAX_LEARNED)
    return np.array(sorted(row.beginning for row in found.collect()), np.uint64)


@dataclass
class ToxicityModel:
    """What a fit leaves, as plain arrays that every task can evaluate.

    Each tree is complete: node i splits on ``features[tree, i]`` at ``thresholds[tree, i]`` and
    leads to node 2i + 1 or 2i + 2; ``values`` holds what its leaves add to the margin. Without
    trees (labels of one kind only), every score is ``prior``.
    """

    prior: float
    learned: np.ndarray
    features: np.ndarray | None = None
    thresholds: np.ndarray | None = None
    values: np.ndarray | None = None
    # Raw scores and the calibrated ones they stand for.
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        """The uncalibrated score (0 to 1) of each row of FEATURES."""
        margin = np.zeros(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
            margin += values[node - len(features)]
        return 1 / (1 + np.exp(-2 * margin))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The calibrated score of each text; a hundredth of the raw one keeps an order among equal ones."""
        if self.features is None:
            return np.full(len(texts), self.prior)
        raw = self.raw_scores(text_features(texts, self.learned))
        return np.clip(0.99 * np.interp(raw, self.raw, self.calibrated) + 0.01 * raw, 0, 1)


def _tree_arrays(model: GBTClassificationModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trees of ``model`` as complete ones; a leaf higher up is repeated below."""
    inner = (1 << TREE_DEPTH) - 1
    count = len(model.trees)
    features, thresholds, values = np.zeros((count, inner), np.int64), np.full((count, inner), np.inf), np.zeros((count, inner + 1))

    def fill(tree: int, place: int, node, weight: float) -> None:
        if place >= inner:
            values[tree, place - inner] = weight * node.prediction()
            return
        leaf = node.subtreeDepth() == 0
        if not leaf:
            features[tree, place], thresholds[tree, place] = node.split().featureIndex(), node.split().threshold()
        fill(tree, 2 * place + 1, node if leaf else node.leftChild(), weight)
        fill(tree, 2 * place + 2, node if leaf else node.rightChild(), weight)

    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        fill(i, 0, tree._java_obj.rootNode(), weight)
    return features, thresholds, values


def bounded_labels(labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """About ``max_rows`` of ``labels`` (doc_id, toxic), chosen by a hash of doc_id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most about MAX_LABELLED labels are used. Three quarters of them, by a hash, teach the
    word beginnings and the trees, the rest the calibration. Null labels and ids are ignored.
    """
    # The bounded sample of labels is the small side; texts are filtered where they are read.
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(bounded_labels(labels)), "doc_id")
    # Copies of one text are one piece of evidence.
    sample = sample.withColumn("digest", F.xxhash64("text")).dropDuplicates(["digest", "toxic"]).drop("digest")
    sample = saved(sample.withColumn("calibrates", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0), "labelled-texts")
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = toxic / rows if rows else 0.0
    kinds = sample.groupBy("calibrates").agg(F.countDistinct("toxic").alias("n")).where("n = 2").count()
    if kinds < 2:
        return ToxicityModel(prior, np.empty(0, np.uint64))
    learned = learn_beginnings(sample.where("NOT calibrates"), prior)
    featured = saved(sample.select("calibrates", F.col("toxic").cast("double").alias("toxic"), _features_udf(learned)("text").alias("values")), "toxicity-features")
    vectors = featured.withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=TREE_DEPTH, stepSize=0.3, maxBins=32, seed=7).fit(vectors.where("NOT calibrates"))
    raw = trees.transform(vectors.where("calibrates")).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw)
    return ToxicityModel(prior, learned, *_tree_arrays(trees), calibration.boundaries.toArray(), calibration.predictions.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_at: float = TOXIC_AT) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 where the score reaches ``toxic_at``).

    Every whole text is scored; null and empty ones too, by features that are all zero. Other
    columns stay, but a column named score or predicted is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate(by_slices(model.scores, texts, SLICE_BYTES) or [np.empty(0)]))

    # Only the texts go to Python, and only a number comes back.
    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_at).cast("int"))
