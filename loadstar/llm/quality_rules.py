"""Quality rules: simple text statistics, then a hashed n-gram likelihood ratio.

Token unigrams and bigrams are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one over trusted documents and one
over the whole corpus. A document's score is the mean log ratio of the two
over its n-grams, so long and short texts compare. Documents that score below
a fixed threshold are rejected.

Null and empty texts have no words and fail the base rules. Repeated rows are
judged alike. Words and word pairs that no trusted document has count against a
text, so the trusted documents must be many enough to cover the usual ones. Without trusted documents every ratio is zero and only the base
rules reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.bitfilter import likely
from loadstar.llm.tables import read_table, settle
from loadstar.llm.textbytes import SpanHash, mix, spans, text_blocks, windows, words

# N-gram buckets up to this many documents. Their number then grows with the square root of the
# corpus, as vocabularies do.
BUCKETS = 1 << 14
BUCKET_DOCUMENTS = 10_000
MIN_SCORE = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_BYTES = 1 << 20   # counted at once, so that adding up the buckets stays cheap

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_KIND = np.full(256, 2, np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def bucket_number(n_docs: int) -> int:
    """Buckets for a corpus of ``n_docs`` documents, a power of two."""
    growth = max(n_docs / BUCKET_DOCUMENTS, 1) ** 0.5
    return BUCKETS << int(np.log2(growth) + 0.5)


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every token unigram and bigram of a block."""
    starts, ends = spans(_KIND[data])
    hashes = SpanHash(data)(starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    pairs = windows(hashes, 2)
    inside = owner[1:] == owner[:-1]
    both = np.concatenate([hashes, pairs[inside]])
    return (both % np.uint64(buckets)).astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """N-gram counts per bucket over all rows of a one-column text table."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"].tolist(), COUNT_BYTES):
                total += np.bincount(_features(data, offsets, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    rows = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def trusted_counts(docs: DataFrame, trusted: DataFrame, buckets: int) -> np.ndarray:
    """N-gram counts over the documents listed in ``trusted``, without moving their texts.

    A bit filter picks the documents. The few that pass it without being
    trusted are looked up by an exact join, and their counts taken off again.
    """
    def picked(ids: DataFrame) -> DataFrame:
        return likely(docs.where("doc_id is not null"), ids, "doc_id")

    hits = picked(trusted)
    wrong = settle(hits.select("doc_id").join(trusted, "doc_id", "left_anti").distinct(), "untrusted_hits")
    counts = bucket_counts(hits, buckets)
    return counts if wrong.isEmpty() else counts - bucket_counts(picked(wrong).join(wrong, "doc_id", "left_semi"), buckets)


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio per bucket of the two add-one smoothed multinomials."""
    if not trusted.sum():
        return np.zeros(len(trusted))
    return (np.log((trusted + 1) / (trusted.sum() + len(trusted)))
            - np.log((corpus + 1) / (corpus.sum() + len(corpus))))


def duplicate_lines(text: bytes | None) -> int:
    """Lines that hold a word and equal an earlier line of the same text."""
    lines = [x for x in bytes(text or b"").split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_statistics(texts: list) -> np.ndarray:
    """Rows of ``STATS`` for a list of texts."""
    out = np.zeros((len(texts), 5), np.int64)
    out[:, 3] = [duplicate_lines(t) for t in texts]
    for first, last, data, offsets in text_blocks(texts):
        n = last - first
        starts, ends = words(data)
        owner = np.searchsorted(offsets, starts, "right") - 1
        char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        out[first:last, 0] = np.bincount(owner, minlength=n)
        out[first:last, 1] = np.bincount(owner, char[ends] - char[starts], minlength=n)
        out[first:last, 2] = np.add.reduceat(_SYMBOL[data], offsets[:-1], dtype=np.int64)
        triples = windows(SpanHash(data)(starts, ends), 3)
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        keys = mix(triples[whole] + owner[whole].astype(np.uint64))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = whole[count[which] > 1]
        covered = np.zeros(len(starts), bool)
        for k in range(3):
            covered[again + k] = True
        out[first:last, 4] = np.bincount(owner[covered], minlength=n)
    return out


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, the text statistics, base_failed, score and kept for every document."""
    trusted = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    buckets = bucket_number(docs.count())
    ratios = log_ratios(trusted_counts(docs.select("doc_id", "text"), trusted, buckets), bucket_counts(docs, buckets))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            stats = text_statistics(texts)
            means = np.zeros(len(texts))
            for first, last, data, offsets in text_blocks(texts):
                found, owner = _features(data, offsets, len(ratios))
                total = np.bincount(owner, ratios[found], minlength=last - first)
                means[first:last] = total / np.maximum(np.bincount(owner, minlength=last - first), 1)
            failed = (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEATED_PERCENT * stats[:, 0])
            out = pd.DataFrame(stats, columns=[c.split()[0] for c in STATS.split(", ")])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out.assign(base_failed=failed, kept=~failed & (means >= MIN_SCORE), score=means)

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(score, f"doc_id long, {STATS}, base_failed boolean, kept boolean, score double"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document, with the documents labelled good as the trusted target."""
    return score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    kept = score_documents(docs, read_table(spark, base_dir, "labels")).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
