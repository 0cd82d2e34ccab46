"""Count the tokens of texts under a byte-pair vocabulary, without producing any token ids.

A text is cut at the vocabulary's special strings, then into pieces (letters,
digits, signs and blanks, as byte-level vocabularies do). Each piece starts as
one symbol a byte, held in a linked list, with its adjacent pairs in a heap.
The pair of lowest rank merges first, the leftmost among equals. A piece has
as many tokens as it had symbols, less its merges. Counts of short pieces are
kept, since the same words come again.

Null and empty texts have no tokens. Text length is not limited: a piece of n
bytes takes n log n steps, and one text is held at a time. Every row is counted
by itself, so repeated rows give repeated counts; other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
KEPT_PIECES = 500_000
# How byte-level vocabularies cut a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it can be printed, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairMerger:
    """Ranked merges of byte strings, and the special strings that count as one token."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int], special: list[str]):
        self.ranks = ranks
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self._counts: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> PairMerger:
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        letters = byte_letters()
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in vocabulary["model"]["merges"])
        ranks = {tuple(bytes(letters[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)}
        return cls(ranks, [t["content"] for t in vocabulary["added_tokens"]])

    def merged_length(self, piece: bytes) -> int:
        """Symbols left of one piece when no pair can merge any more."""
        n, ranks = len(piece), self.ranks
        symbol: list[bytes | None] = [piece[i:i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbol, symbol[1:])) if pair in ranks]
        heapify(heap)
        left = n
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            # Either side may have merged since the pair was pushed.
            if symbol[i] is None or j == n or ranks.get((symbol[i], symbol[j])) != rank:
                continue
            symbol[i] += symbol[j]
            symbol[j] = None
            k = after[i] = after[j]
            left -= 1
            if k < n:
                before[k] = i
                following = ranks.get((symbol[i], symbol[k]))
                if following is not None:
                    heappush(heap, (following, i))
            h = before[i]
            if h >= 0:
                preceding = ranks.get((symbol[h], symbol[i]))
                if preceding is not None:
                    heappush(heap, (preceding, h))
        return left

    def _piece_tokens(self, piece: str) -> int:
        known = self._counts.get(piece)
        if known is None:
            known = self.merged_length(piece.encode())
            if len(piece) <= 64:
                if len(self._counts) >= KEPT_PIECES:
                    self._counts.clear()
                self._counts[piece] = known
        return known

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        plain = self.special.split(text) if self.special else [text]
        return len(plain) - 1 + sum(sum(map(self._piece_tokens, PIECE.findall(part))) for part in plain)


def count_tokens(docs: DataFrame, merger: PairMerger) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(merger)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [shared.value.count(t) for t in batch["text"]]})

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select("doc_id", n_bytes.alias("n_bytes"), "text")
            .mapInPandas(count, "doc_id long, n_bytes long, n_tokens long"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of ``TOKEN_LIMIT`` tokens.

    The vocabulary lies in the folder named by TOKENIZER_DIR.
    """
    merger = PairMerger.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(read_table(spark, base_dir, "documents"), merger).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
