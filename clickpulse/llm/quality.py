"""Score documents for quality with gradient-boosted trees over text statistics.

Histogram-based boosted trees are trained on labelled documents with Spark's
ML library, then flattened into arrays, so that scoring walks all trees for a
whole batch of documents at once in numpy. Only statistics of the text are
inputs; its language, source and id are not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import any_columns, documents, small_batches, stored, text_bytes
from clickpulse.sources.tables import read_table

FEATURES = (
    "words", "word_length", "distinct_words", "top_word", "doubled_words", "long_words", "lines", "distinct_lines",
    "digits", "capitals", "stops", "marks", "symbols", "bars", "shouts", "other_bytes")
ACCEPTED = 0.7

_CLASSES = {
    "digits": b"0123456789", "capitals": bytes(range(65, 91)), "stops": b".,;:?", "marks": b"'\"()-",
    "symbols": b"#*$%&<>=_{}[]\\/^~`@+", "bars": b"|", "shouts": b"!", "other_bytes": bytes(range(128, 256))}
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_bytes), _k] = 1


def statistics(text: bytes) -> list[float]:
    """The values named in ``FEATURES``: counts as logarithms, the rest as shares; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, lines = len(words), [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(words)
    size = len(text)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF
    return [
        float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n ** 0.8, max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n, sum(c for w, c in counts.items() if len(w) > 24) / n,
        float(np.log1p(len(lines))), len(set(lines)) / len(lines), *(kinds / size).tolist()]


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` for every whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", text_bytes()).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, features array<double>")


class FlatTrees:
    """Boosted trees as arrays over all nodes: feature, threshold, children and value; a leaf is its own child."""

    def __init__(self, model: GBTClassificationModel):
        feature, threshold, left, right, value, self.roots = [], [], [], [], [], []

        def add(node, weight: float) -> int:
            at = len(value)
            value.append(weight * node.prediction())
            inner = node.subtreeDepth() > 0
            feature.append(node.split().featureIndex() if inner else 0)
            threshold.append(node.split().threshold() if inner else 0.0)
            left.append(at)
            right.append(at)
            if inner:
                left[at], right[at] = add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        for tree, weight in zip(model.trees, model.treeWeights):
            self.roots.append(add(tree._java_obj.rootNode(), weight))
        self.depth = max(tree.depth for tree in model.trees)
        self.feature, self.threshold, self.value = np.array(feature), np.array(threshold), np.array(value)
        self.left, self.right = np.array(left), np.array(right)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        at = np.tile(self.roots, (len(rows), 1))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def train(features: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 4) -> FlatTrees | float:
    """Fit boosted trees to ``labels`` (``doc_id, quality``) of the documents in ``features``.

    Rows without a label are left out. Where only one label occurs there is
    nothing to learn, and the share of label 1 (a half without any label) stands for all.
    """
    known = stored(
        features.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")),
                      "doc_id").select(array_to_vector("features").alias("features"), "label"), "labelled")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return next(iter(counts), 0.5)
    learner = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, maxBins=64, seed=7)
    return FlatTrees(learner.fit(known))


def scored(features: DataFrame, model: FlatTrees | float) -> DataFrame:
    """``doc_id, score`` for every row of features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            found = np.full(len(rows), model) if isinstance(model, float) else model.score(rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return features.mapInArrow(run, f"doc_id {dict(features.dtypes)['doc_id']}, score double")


def held_out(name: str = "doc_id"):
    """Every fourth document by the checksum of its id is kept from training."""
    return F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learned from labels not held out."""
    features = stored(with_features(docs), "features")
    model = train(features, labels.where(~held_out()))
    return scored(features, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


@any_columns
def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects, columns unchanged.

    Rows of a repeated id go if one of them is rejected; a row without an id stays.
    """
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality_scores(documents(spark, folder), read_table(spark, folder, "labels"))
