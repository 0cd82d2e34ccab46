"""Score text quality with gradient-boosted trees over document statistics.

Statistics are cut into histogram bins, and trees of fixed depth are grown on
the bins' gradient sums. Each tree is stored as flat arrays of features,
thresholds and leaves, so a batch of documents walks a tree level by level in
a few numpy steps.

The fit uses at most ``SAMPLE`` labelled documents, chosen by the hash of
their id. Null and empty texts have all-zero statistics and get a score too.
Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.language_id import held_out
from loadstar.llm.quality_rules import text_statistics
from loadstar.llm.tables import read_table

SAMPLE = 20_000
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.15
CUT = 0.3
_CLASSES = np.zeros((256, 5))
_CLASSES[65:91, 0] = _CLASSES[48:58, 1] = _CLASSES[10, 2] = _CLASSES[33, 3] = 1
_CLASSES[[44, 46, 59, 58, 63], 4] = 1


def features(texts: list) -> np.ndarray:
    """Length and shares of words, symbols, repeats, capitals, digits, lines and marks."""
    stats = text_statistics(texts).astype(float)
    count = np.stack([np.bincount(np.frombuffer(t or b"", np.uint8), minlength=256) @ _CLASSES for t in texts])
    n_words, chars = np.maximum(stats[:, :1], 1), np.maximum(stats[:, 1:2], 1)
    return np.hstack([np.log1p(stats[:, :1]), stats[:, 1:2] / n_words, stats[:, 2:3] / chars, stats[:, 3:] / n_words,
                      count / chars])


def _tree(bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree; return its split features, split bins and leaf values."""
    inner = 2**DEPTH - 1
    feature, cut, node = np.zeros(inner, np.int64), np.full(inner, BINS), np.zeros(len(g), np.int64)
    for at in range(inner):
        mine, best = node == at, 1e-6
        total_g, total_h = g[mine].sum(), h[mine].sum()
        for f in range(bins.shape[1] if mine.any() else 0):
            left_g = np.cumsum(np.bincount(bins[mine, f], g[mine], BINS))
            left_h = np.cumsum(np.bincount(bins[mine, f], h[mine], BINS))
            gain = (left_g**2 / (left_h + 1) + (total_g - left_g)**2 / (total_h - left_h + 1)
                    - total_g**2 / (total_h + 1))
            if gain.max() > best:
                best, feature[at], cut[at] = gain.max(), f, gain.argmax()
        node[mine] = 2 * at + 1 + (bins[mine, feature[at]] > cut[at])
    leaf = node - inner
    size = 2**DEPTH
    return feature, cut, -RATE * np.bincount(leaf, g, size) / (np.bincount(leaf, h, size) + 1)


def fit(x: np.ndarray, y: np.ndarray) -> dict:
    """Boost trees on the logistic loss."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    mean = np.clip(y.mean(), 0.01, 0.99)
    model = {"edges": edges, "base": np.log(mean / (1 - mean)), "trees": []}
    total = np.full(len(y), model["base"])
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        tree = _tree(bins, p - y, p * (1 - p))
        model["trees"].append(tree)
        total += _walk(tree, bins)
    return model


def _walk(tree: tuple, bins: np.ndarray) -> np.ndarray:
    feature, cut, leaves = tree
    node, row = np.zeros(len(bins), np.int64), np.arange(len(bins))
    for _ in range(DEPTH):
        node = 2 * node + 1 + (bins[row, feature[node]] > cut[node])
    return leaves[node - len(feature)]


def predict(model: dict | None, x: np.ndarray) -> np.ndarray:
    if model is None:
        return np.full(len(x), 0.5)
    bins = np.stack([np.searchsorted(model["edges"][:, f], x[:, f]) for f in range(x.shape[1])], 1)
    return 1 / (1 + np.exp(-model["base"] - sum(_walk(t, bins) for t in model["trees"])))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, held_out, score and predicted for every document."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"],
                                    "x": list(features(batch["text"].tolist()))})

    texts = docs.select("doc_id", held_out().alias("held_out"), F.col("text").cast("binary").alias("text"))
    sample = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "y", "text")
              .mapInPandas(measure, "doc_id long, y int, x array<double>").toPandas())
    sample = sample.sort_values("doc_id", kind="stable")
    model = docs.sparkSession.sparkContext.broadcast(
        fit(np.stack(sample["x"].tolist()), sample["y"].to_numpy(float)) if len(sample) else None)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                p = predict(model.value, features(batch["text"].tolist()))
                yield batch[["doc_id", "held_out"]].assign(score=p, predicted=(p >= CUT).astype(np.int32))

    return texts.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def quality_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
