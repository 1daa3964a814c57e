"""A quality classifier: histogram gradient-boosted trees over statistics of the whole text.

Texts are reduced to a few numbers (shares of character kinds, word lengths, repetition) inside
the tasks that read them.  Trees are fitted on a bounded sample of labelled documents, then
flattened into arrays, so scoring a batch walks all its documents down every tree with a few
numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.words import span_hashes, text_slices, utf8_buffer, word_spans
from plinth.operators.parallelism import spread_input
from plinth.sources.tables import load_table

SAMPLE_ROWS = 20_000    # labelled documents that the trees are fitted on
REJECT_BELOW = 0.3
TREES, DEPTH, BINS, LEARNING_RATE, SMOOTHING = 60, 4, 64, 0.2, 1.0

_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789", "space": b" \t", "line": b"\n\r", "stop": b".,;:?'\"()-",
    "sign": b"!#$%&*+/<=>@[\\]^_`{|}~",
}


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty or null text has zeros."""
    raw, starts = utf8_buffer(texts)
    lengths = np.diff(starts)
    columns = [np.log1p(lengths)]
    filled = np.flatnonzero(lengths > 0)
    kind_of = np.zeros(256, dtype=np.uint8)
    for number, members in enumerate(_KINDS.values(), start=1):
        kind_of[list(members)] = number
    kinds = kind_of[raw]
    for number in range(1, len(_KINDS) + 1):
        share = np.zeros(len(lengths))
        if len(filled):
            share[filled] = np.add.reduceat(kinds == number, starts[:-1][filled], dtype=np.int64)
        columns.append(share / np.maximum(lengths, 1))
    begins, ends = word_spans(raw, starts)
    bounds = np.searchsorted(begins, starts, side="left")
    words, sizes = span_hashes(raw, begins, ends, fold=True), ends - begins
    per_text = np.zeros((len(lengths), 6))
    for text, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            own, counts = np.unique(words[a:b], return_counts=True)
            per_text[text] = (np.log1p(b - a), sizes[a:b].mean(), sizes[a:b].std(),
                              len(own) / (b - a), counts.max() / (b - a),
                              (words[a:b - 1] == words[a + 1:b]).sum() / (b - a))
    return np.column_stack([*columns, per_text])


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, level by level in flat arrays."""

    base: float
    depth: int
    feature: np.ndarray     # (trees, inner nodes)
    threshold: np.ndarray   # (trees, inner nodes); larger values go right
    leaf: np.ndarray        # (trees, leaves)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES,
              depth: int = DEPTH) -> BoostedTrees:
    """Boost trees for the logistic loss on binned features.

    Each level takes the gradient and curvature sums of every (node, feature, bin) from one
    histogram and splits every node where the gain is largest.  Without rows of both labels
    the model is constant.
    """
    inner, leaves, features = 2 ** depth - 1, 2 ** depth, rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))), depth,
                         np.zeros((trees, inner), dtype=np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not len(rows) or labels.min() == labels.max():
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], rows[:, f], side="left")
                              for f in range(features)])
    cell = binned + np.arange(features) * BINS
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            width = 2 ** level
            at = ((node - (width - 1))[:, None] * (features * BINS) + cell).ravel()
            shape = (width, features, BINS)
            left = [np.bincount(at, np.repeat(w, features), width * features * BINS)
                    .reshape(shape).cumsum(axis=2) for w in (slope, curve)]
            both = [x[:, :, -1:] for x in left]
            gain = (left[0] ** 2 / (left[1] + SMOOTHING)
                    + (both[0] - left[0]) ** 2 / (both[1] - left[1] + SMOOTHING)
                    - both[0] ** 2 / (both[1] + SMOOTHING))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            useful = gain[np.arange(width), best] > 1e-6
            chosen, cut = np.divmod(best, BINS - 1)
            nodes = width - 1 + np.arange(width)
            model.feature[tree, nodes] = chosen
            model.threshold[tree, nodes] = np.where(useful, edges[cut, chosen], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[tree, node]]
                                   > model.threshold[tree, node])
        leaf = node - inner
        model.leaf[tree] = LEARNING_RATE * (np.bincount(leaf, slope, leaves)
                                            / (np.bincount(leaf, curve, leaves) + SMOOTHING))
        total += model.leaf[tree][leaf]
    return model


def held_out(row_id: Column) -> Column:
    """Whether a document is kept from fitting: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([row for part in text_slices(texts) for row in document_statistics(texts[part])],
                    pa.list_(pa.float64()))


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on at most ``sample_rows`` labelled documents (labels: doc_id, quality 0 or 1).

    The sample is the rows with the smallest hash of their id, never a held-out one.  Null
    labels and ids are ignored.
    """
    sample = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .filter(~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(sample_rows))
    # The sample's size is fixed, so every task can hold it.
    joined = (spread_input(docs.select("doc_id", "text"))
              .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")))
    measured = joined.select("doc_id", "quality", F.arrow_udf(_statistics, "array<double>")(
        F.col("text").cast("string")).alias("numbers"))
    rows = measured.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows).toArrow()
    numbers = np.array(rows["numbers"].to_pylist(), dtype=float)
    width = document_statistics(pa.array([""])).shape[1]
    return fit_trees(numbers.reshape(-1, width), np.array(rows["quality"], dtype=float))


def _scorer(model: BoostedTrees) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(
            model.scores(document_statistics(texts[part])) for part in text_slices(texts))]))
    return score


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Chance (0 to 1) that a text is of good quality; null and empty texts get one too."""
    return F.arrow_udf(_scorer(model), "double")(text.cast("string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for each document, fitted on the labelled part of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, load_table(spark, data_dir, "labels"))
    scored = spread_input(docs.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
