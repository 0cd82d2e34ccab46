"""Encode texts as vocabulary pieces with a weighted transducer, and decode them.

The transducer is compiled once, into states and their arcs. It chains three
steps: the normaliser (a blank is read as a marker, and one marker leads the
text), a chain of arcs per piece, and byte arcs for characters that no piece
spells. The vocabulary is one of ranked merges, so the weight of a piece depends
on the piece before it: zero if merging would leave the two apart, infinite if it
would not. The merge that made each piece is stored when compiling, and tells
the weight without merging text again. Composing the transducer with a text
gives a lattice, whose shortest path in the tropical semiring is the encoding
that the merges define. No piece spans the start of a marker run or a line end,
so paths are found per segment and kept for segments that come again.

Null texts encode to null; empty texts to no pieces; repeated rows are encoded
each. Decoding gives back the text, with markers of its own read as blanks: the
vocabulary has one piece for both.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.tables import read_table

MARK = "▁"
MODEL = "piece_bpe_32k.model"
KEPT_SEGMENTS = 200_000
KEPT_PAIRS = 500_000
SPELLED = -1   # stands for a character spelled in bytes: it merges with nothing
_SEGMENT = re.compile(f"\n|[ {MARK}]+[^ {MARK}\n]*|[^ {MARK}\n]+")


class PieceTransducer:
    """Piece arcs and byte arcs, composed with one segment at a time."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        self.text = [p for p, _ in pieces]
        self.byte_ids = byte_ids
        self.byte_of = {piece: b for b, piece in enumerate(byte_ids)}
        special = set(byte_ids)
        self.ids = {p: i for i, (p, _) in enumerate(pieces) if p and i not in special}
        if any("\n" in p or re.search(f"[^{MARK}]{MARK}", p) for p in self.ids):
            raise ValueError("a piece spans two segments")
        self.rank = [-score for _, score in pieces]
        self._parts: dict[int, tuple[int, int]] = {}   # the two pieces whose merge made a piece
        self._unordered: set[int] = set()              # pieces made from one of a later rank
        self._arcs: list[dict[str, int]] = [{}]        # by state: character to next state
        self._ends: list[int | None] = [None]          # by state: the piece spelled so far
        for piece, i in self.ids.items():
            if self._compile_merge(piece, i):
                self._compile_arcs(piece, i)
        self._apart: dict[tuple[int, int], bool] = {}
        self._paths: dict[str, list[int]] = {}

    def _merge(self, parts: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
        """Merge the best-ranked neighbours until none is left; also return the merges made."""
        made = []
        while True:
            pairs = [(self.rank[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                return parts, made
            at = min(pairs)[1]
            made.append((parts[at], parts[at + 1]))
            parts = parts[:at] + [parts[at] + parts[at + 1]] + parts[at + 2:]

    def _compile_merge(self, piece: str, i: int) -> bool:
        """Store how merging makes the piece; false if it never does."""
        if len(piece) == 1:
            self.rank[i] = -1.0
            return True
        parts, made = self._merge(list(piece))
        if len(parts) > 1:
            return False
        self._parts[i] = self.ids.get(made[-1][0], SPELLED), self.ids.get(made[-1][1], SPELLED)
        order = [self.rank[self.ids[a + b]] for a, b in made]
        if order != sorted(order) or SPELLED in self._parts[i]:
            self._unordered.add(i)
        return True

    def _compile_arcs(self, piece: str, i: int) -> None:
        state = 0
        for c in piece:
            arcs = self._arcs[state]
            if c not in arcs:
                arcs[c] = len(self._arcs)
                if c == MARK:
                    arcs[" "] = arcs[c]
                self._arcs.append({})
                self._ends.append(None)
            state = arcs[c]
        self._ends[state] = i

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Undo the merges of both pieces, latest first. At each step the two parts
        at the border must not have a merge of their own that comes before the
        merge just undone.
        """
        if left == SPELLED or right == SPELLED:
            return True
        if left in self._unordered or right in self._unordered:
            pair = [self.text[left], self.text[right]]
            return self._merge(list("".join(pair)))[0] == pair
        ids, rank, text, parts = self.ids, self.rank, self.text, self._parts
        limit, tie = float("inf"), False
        while True:
            both = ids.get(text[left] + text[right])
            if both is not None and (rank[both] < limit or tie and rank[both] == limit):
                return False
            if right in parts and rank[right] >= rank[left]:
                limit, tie, right = rank[right], True, parts[right][0]
            elif left in parts:
                limit, tie, left = rank[left], False, parts[left][1]
            else:
                return True

    def shortest_path(self, segment: str) -> list[int]:
        """Piece ids of the path of finite weight through the segment's lattice."""
        n, all_arcs, ends, apart = len(segment), self._arcs, self._ends, self._apart
        last: list[int | None] = [None] * (n + 1)
        start = [0] * (n + 1)
        last[0] = SPELLED
        for i in range(n):
            before, state, j = last[i], 0, i
            while j < n:
                state = all_arcs[state].get(segment[j])
                j += 1
                if state is None:
                    break
                piece = ends[state]
                if piece is None or last[j] is not None:
                    continue
                free = apart.get((before, piece))
                if free is None:
                    if len(apart) >= KEPT_PAIRS:
                        apart.clear()
                    free = apart[before, piece] = self.stay_apart(before, piece)
                if free:
                    last[j], start[j] = piece, i
            if last[i + 1] is None:
                last[i + 1], start[i + 1] = SPELLED, i
        out, j = [], n
        while j:
            piece, i = last[j], start[j]
            out.extend([self.byte_ids[b] for b in reversed(segment[i:j].encode())] if piece == SPELLED else [piece])
            j = i
        return out[::-1]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        paths = self._paths
        for segment in _SEGMENT.findall(" " + text) if text else ():
            path = paths.get(segment)
            if path is None:
                path = self.shortest_path(segment)
                if len(paths) >= KEPT_SEGMENTS:
                    paths.clear()
                if len(segment) <= 64:
                    paths[segment] = path
            out += path
        return out

    def decode(self, ids: list[int]) -> str:
        data = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.text[i].encode() for i in ids)
        return data.decode().replace(MARK, " ")[1:]


def load_transducer(model_file: str) -> PieceTransducer:
    """Compile the transducer from a vocabulary file with byte fallback and an identity normaliser."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = [("" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i), model.get_score(i))
              for i in range(size)]
    return PieceTransducer(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Return doc_id, n_pieces, piece_ids and round_trip (decoding gave the text, markers read as blanks)."""
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fst = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = [None if t is None else fst.encode(t) for t in part["text"]]
                same = [None if i is None else (fst.decode(i) if i else "") == t.replace(MARK, " ")
                        for i, t in zip(ids, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "piece_ids": ids,
                                    "round_trip": pd.Series(same, dtype="object")})

    return (docs.select("doc_id", "text")
            .mapInPandas(encode, "doc_id long, piece_ids array<int>, round_trip boolean")
            .select("doc_id", F.when(F.col("piece_ids").isNull(), 0).otherwise(F.size("piece_ids")).alias("n_pieces"),
                    "piece_ids", "round_trip"))


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with the vocabulary in the folder named by TOKENIZER_DIR."""
    return encode_stage(spark, read_table(spark, base_dir, "documents"), base_dir)


def encode_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents given."""
    return encode_documents(docs, load_transducer(os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))
