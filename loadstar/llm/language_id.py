"""Identify languages with string kernels, landmarks and ridge regression.

Two texts are as similar as the number of byte 1- to 3-grams that both hold,
scaled by how many each holds. The kernel is approximated through landmarks
(the Nyström method), and one ridge regression per language separates it from
the rest. Prediction folds landmarks and weights into one matrix, so a batch of
texts is scored by one matrix product.

The fit uses a bounded sample: ``SAMPLE`` labelled documents per language,
chosen by the hash of their id. Null texts and texts without a letter are
``und`` with score 0, and so are all texts when nothing is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.tables import read_table

CELLS = 1 << 15
SAMPLE = 400
LANDMARKS = 256
RIDGE = 1e-2
UNKNOWN = "und"


def held_out() -> F.Column:
    """Whether a document is kept out of every fit: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def presence(text: bytes) -> np.ndarray:
    """Which hashed byte 1- to 3-grams a text holds."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    seen = np.zeros(CELLS, bool)
    seen[b] = True
    seen[(b[:-1] * 257 + b[1:] * 7919 + 1) % CELLS] = True
    seen[(b[:-2] * 66049 + b[1:-1] * 104729 + b[2:] * 31 + 2) % CELLS] = True
    return seen


def fit(x: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Fit one ridge regression per language; return the folded weights and the languages."""
    names = sorted(set(langs))
    x = x.astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    marks = x[np.random.default_rng(7).permutation(len(x))[:LANDMARKS]]
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = value > 1e-6
    root = vector[:, keep] / np.sqrt(value[keep])
    z = (x @ marks.T) @ root
    y = (langs[:, None] == np.array(names)[None, :]).astype(float)
    w = np.linalg.solve(z.T @ z + RIDGE * len(x) * np.eye(z.shape[1]) / 100, z.T @ y)
    return (marks.T @ (root @ w)).astype(np.float32), names


def identify(docs: DataFrame) -> DataFrame:
    """Return doc_id, held_out, lang_pred and score for every document."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("k", F.row_number().over(order)).where(f"k <= {SAMPLE}").select("doc_id", "lang"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "bits": [np.packbits(presence(t)).tobytes() for t in batch["text"]]})

    sample = (docs.where("text is not null").select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
              .mapInPandas(pack, "doc_id long, lang string, bits binary").toPandas().sort_values(["doc_id", "bits"]))
    weights, names = None, []
    if len(sample):
        bits = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1), axis=1)
        weights, names = fit(bits, sample["lang"].to_numpy(object))
    model = docs.sparkSession.sparkContext.broadcast((weights, names))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, names = model.value
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at:at + 64]
                lang, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if names:
                    x = np.stack([presence(t or b"") for t in part["text"]]).astype(np.float32)
                    values = (x @ weights) / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
                    lettered = part["lettered"].to_numpy(bool)
                    lang[lettered] = np.array(names, object)[values.argmax(1)][lettered]
                    score[lettered] = np.clip(values.max(1), 0, 1)[lettered]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "held_out": part["held_out"].to_numpy(),
                                    "lang_pred": lang, "score": score})

    return (docs.select("doc_id", held_out().alias("held_out"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
            .mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double"))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return identify(read_table(spark, base_dir, "documents"))
