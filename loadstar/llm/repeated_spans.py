"""Remove long byte strings that occur more than once in the corpus.

The corpus is never sorted byte by byte; it is parsed first. A rolling hash
picks, in every window of the given length, its smallest 64-byte gram: the
trigger. Equal windows have equal triggers at equal offsets, so the triggers cut
texts into overlapping phrases of windows. The dictionary holds each distinct
phrase once, with its number of occurrences. A phrase that occurs twice is
repeated whole.

On request a window ends earlier, after a number of words. Where it ends follows
from its own bytes, so equal passages have equal windows in that case, too.
Phrases can then hold the bytes of the full windows as well, so that one search
tells long strings and short passages apart.

Phrases that share a trigger but differ elsewhere are put in corpus order: first
by the suffix of the phrase up to the trigger (suffix array of the dictionary),
then by what follows the trigger (suffix array of the parse). Equal windows are
neighbours in that order. A trigger with very many phrases is split by longer
common strings, so that no task ever sorts an unbounded group.

Null and empty texts have no bytes. Repeated rows count as separate texts and
so remove each other's long strings. Very long texts are read in overlapping
slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.bitfilter import likely
from loadstar.llm.tables import read_table, settle
from loadstar.llm.textbytes import BLANKS, SpanHash, mix, text_blocks, words

LENGTH = 400
PASSAGE_WORDS = 50     # a repeated passage of so many words is cut from a corpus, however short they are
GRAM = 64              # less than the shortest passage of PASSAGE_WORDS words
SLICE = 1 << 20
LARGEST_GROUP = 1000   # phrases of one trigger that are sorted together
BUCKET_BYTES = 1 << 19
SPLIT_WIDTHS = (42, 1)
_KEY = ["doc_id", "text_key"]
_PHRASES = ("doc_id long, text_key long, trigger long, phrase long, lo long, hi long, end long, more long, "
            "at long, n long")
_SPANS = "doc_id long, text_key long, lo long, end long, string_end long"
# Blanks sort first, so that a word stands right before the longer words that begin with it.
_SORTED = bytes(np.argsort(np.argsort([b not in BLANKS for b in range(256)], kind="stable")).astype(np.uint8))


def _window_ends(data: np.ndarray, most_words: int | None, start: np.ndarray, lead: int = 0) -> np.ndarray:
    """Where the windows from ``start`` on end: after ``LENGTH`` bytes or, if sooner, ``most_words`` words.

    With a ``lead``, where the part ends that they share with all windows that start up to ``lead`` bytes before.
    """
    ends = start + LENGTH - lead
    if most_words is None:
        return ends
    word_ends = np.append(words(data)[1], np.full(most_words, len(data) + LENGTH))
    # At most every second byte ends a word.
    return np.minimum(ends, word_ends[np.searchsorted(word_ends, start, "right") + most_words - (lead + 1) // 2 - 1])


def _smallest(h: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Position of the leftmost smallest value in every run of ``width`` values from ``start`` on."""
    at, span, found = np.arange(len(h)), 1, np.zeros(len(start), np.int64)
    longest = width.max(initial=1)
    while True:
        fits = np.flatnonzero((width >= span) & (width < 2 * span))
        if len(fits):
            left, right = at[start[fits]], at[start[fits] + width[fits] - span]
            found[fits] = np.where(h[right] < h[left], right, left)
        if 2 * span > longest:
            return found
        left, right = at[:-span], at[span:]
        at = np.where(h[right] < h[left], right, left)
        span *= 2


def _phrase_ids(h: SpanHash, lo: np.ndarray, hi: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (h(lo, end) + (at - lo + ((hi - lo) << 32)).astype(np.uint64)).view(np.int64)


def _more(apart: bool, hi: np.ndarray, end: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """How many bytes phrases hold after their last window, to tell long strings apart."""
    return np.minimum(hi + LENGTH, text_end) - end if apart else np.zeros_like(end)


def _phrases(most_words: int | None, apart: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cut texts into phrases: the windows from ``lo`` to ``hi`` share the trigger ``at``, the last stops at ``end``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc, key = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            slices = [(k, s, t[s:s + SLICE + LENGTH - 1]) for k, t in enumerate(batch["text"])
                      for s in range(0, len(t), SLICE)]
            text, base = (np.array([s[i] for s in slices], np.int64) for i in (0, 1))
            for first, _, data, offsets in text_blocks([s[2] for s in slices]):
                h = SpanHash(data)
                gram_at = np.arange(len(data) - GRAM + 1)
                grams = h(gram_at, gram_at + GRAM)
                start = np.arange(len(data))
                end = _window_ends(data, most_words, start)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                whole = (end < offsets[owner + 1]) & (start - offsets[owner] < SLICE)
                start, end, owner = start[whole], end[whole], owner[whole]
                pick = _smallest(grams, start, end - start - GRAM + 1)
                new = np.flatnonzero((np.diff(pick, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                last = np.append(new[1:], len(start))[:len(new)] - 1
                lo, hi, end, at, o = start[new], start[last], end[last], pick[new], owner[new]
                more = _more(apart, hi, end, offsets[o + 1] - 1)
                shift = base[first + o] - offsets[o]
                yield pd.DataFrame({
                    "doc_id": doc[text[first + o]], "text_key": key[text[first + o]], "trigger": grams[at].view(np.int64),
                    "phrase": _phrase_ids(h, lo, hi, end + more, at), "lo": lo + shift, "hi": hi + shift, "end": end + shift,
                    "more": more, "at": at + shift, "n": 1})
    return cut


def _phrase_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = [(r.doc_id, r.text_key, e["trigger"], e["lo"], e["hi"], e["at"], e["n"], e["kinds"],
                     r.text[e["lo"]:e["end"] + e["more"]])
                    for r in batch.iloc[at:at + 200].itertuples(index=False) for e in r.entries]
            yield pd.DataFrame(rows, columns=[*_KEY, "trigger", "lo", "hi", "at", "n", "kinds", "data"])


def _split(width: int, most_words: int | None, apart: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cut phrases into runs of at most ``width`` windows, keyed by the string that all windows of a run hold."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["data"].tolist()):
                part, h = batch.iloc[first:last], SpanHash(data)
                lo, hi, at = (part[c].to_numpy() for c in ("lo", "hi", "at"))
                low, high = (at - hi) // width, (at - lo) // width
                row = np.repeat(np.arange(len(part)), high - low + 1)
                run = np.arange(len(row)) - np.repeat(np.cumsum(high - low + 1) - (high + 1), high - low + 1)
                near = at[row] - run * width
                begin, end = np.maximum(lo[row], near - width + 1), np.minimum(hi[row], near)
                shift = offsets[:-1][row] - lo[row]
                common = h(near + shift, _window_ends(data, most_words, near + shift, width - 1))
                stop = _window_ends(data, most_words, end + shift)
                more = _more(apart, end + shift, stop, offsets[1:][row] - 1)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[row], "text_key": part["text_key"].to_numpy()[row],
                    "trigger": mix(common + run.astype(np.uint64)).view(np.int64),
                    "phrase": _phrase_ids(h, begin + shift, end + shift, stop + more, at[row] + shift),
                    "lo": begin, "hi": end, "end": stop - shift, "more": more, "at": at[row], "n": part["n"].to_numpy()[row]})
    return split


def suffix_ranks(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of every suffix ``data[i:ends[i]]`` in byte order; equal suffixes share a rank."""
    at = np.arange(len(data))
    longest = int((ends - at).max(initial=0))
    rank, size = data.astype(np.int64) + 1, 1
    while size < longest:
        after = np.where(at + size < ends, rank[np.minimum(at + size, len(data) - 1)], 0)
        rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1] + 1
        size *= 2
    return rank


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges with the given starts and sizes, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _repeated_windows(part: pd.DataFrame, most_words: int | None, apart: bool) -> pd.DataFrame:
    """Sort the windows of all phrases into corpus order and return the runs that equal a neighbour."""
    texts = part["data"].tolist()
    lo, hi, at = (part[c].to_numpy() for c in ("lo", "hi", "at"))
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    begin = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])

    head = at - lo + GRAM
    ends = np.cumsum(head)
    dictionary = suffix_ranks(data[_ranges(begin, head)], np.repeat(ends, head))

    after = [t[k:].translate(_SORTED) for t, k in zip(texts, (at - lo).tolist())]
    parse = np.empty(len(after), np.int64)
    parse[sorted(range(len(after)), key=after.__getitem__)] = np.arange(len(after))

    sizes = hi - lo + 1
    row, start = np.repeat(np.arange(len(part)), sizes), _ranges(begin, sizes)
    suffix = dictionary[_ranges(ends - head, sizes)]
    order = np.argsort(suffix * len(part) + parse[row])
    h = SpanHash(data)

    def runs(stop: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of the runs of windows that equal a neighbour."""
        window = h(start, stop)
        same = (suffix[order][1:] == suffix[order][:-1]) & (window[order][1:] == window[order][:-1])
        again = np.zeros(len(start), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        found = np.flatnonzero(again & whole & (part["n"].to_numpy()[row] == 1))
        new = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(row[found], prepend=-1) != 0))
        first, last = found[new], found[np.append(new[1:], len(found)) - 1] if len(found) else found
        shift = lo[row[first]] - begin[row[first]]
        return row[first], start[first] + shift, stop[last] + shift

    r, first, end = runs(_window_ends(data, most_words, start), np.ones(len(start), bool))
    string_end = first if apart else end
    if apart:
        text_end = (begin + [len(t) for t in texts])[row]
        strings = runs(np.minimum(start + LENGTH, text_end), start + LENGTH <= text_end)
        r, first, end, string_end = (np.concatenate(c) for c in zip((r, first, end, string_end), (*strings[:2], *strings[1:])))
    return pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[r], "text_key": part["text_key"].to_numpy()[r],
                         "lo": first, "end": end, "string_end": string_end})


def _same_text(left: str, right: str) -> list:
    return [F.expr(f"{left}.{c} <=> {right}.{c}") for c in _KEY]


def repeated_windows(texts: DataFrame, largest_group: int = LARGEST_GROUP, most_words: int | None = None,
                     apart: bool = False) -> DataFrame:
    """Stretches ``lo`` to ``end``, per text, all of whose windows also start elsewhere.

    With ``apart``, ``lo`` to ``string_end`` is the stretch of repeated strings of ``LENGTH`` bytes, or empty.
    """
    def repeated(part: pd.DataFrame) -> pd.DataFrame:
        return _repeated_windows(part, most_words, apart)

    string_end = F.col("end") + F.col("more")
    if apart:
        string_end = F.when(string_end - F.col("lo") >= LENGTH, string_end).otherwise(F.col("lo"))
    phrases = settle(texts.mapInPandas(_phrases(most_words, apart), _PHRASES), "phrases")
    found = []
    for width in (*SPLIT_WIDTHS, None):
        entries = settle(phrases.groupBy("trigger", "phrase").agg(
            F.sum("n").alias("n"), F.min(F.struct(*_KEY, "lo", "hi", "end", "more", "at")).alias("first")), "dictionary")
        known = entries.where("n > 1").select("trigger", "phrase")
        maybe = likely(phrases, known, "phrase")
        found.append(maybe.join(known, ["trigger", "phrase"], "left_semi")
                     .select(*_KEY, "lo", "end", string_end.alias("string_end")))
        if width is None:
            if apart:
                # Phrases are single windows now: with one trigger they are one passage, whatever follows it.
                passages = entries.groupBy("trigger").agg(F.sum("n").alias("n")).where("n > 1")
                found.append(phrases.join(passages, "trigger", "left_semi")
                             .select(*_KEY, "lo", "end", F.col("lo").alias("string_end")))
            break
        varied = entries.groupBy("trigger").agg(F.count("*").alias("kinds")).where("kinds > 1")
        wanted = settle(entries.join(varied, "trigger").select("first.doc_id", "first.text_key", F.struct(
            "trigger", "first.lo", "first.hi", "first.end", "first.more", "first.at", "n", "kinds").alias("entry"))
            .groupBy(*_KEY).agg(F.collect_list("entry").alias("entries")), "entries")
        asked = likely(texts, wanted, "text_key")
        parts = settle(asked.alias("t").join(wanted.alias("w"), _same_text("t", "w")).select("t.*", "w.entries").mapInPandas(
            _phrase_bytes, "doc_id long, text_key long, trigger long, lo long, hi long, at long, n long, kinds long, data binary"),
            "phrase_bytes")
        small = parts.where(F.col("kinds") <= largest_group)
        size = small.agg(F.sum(F.length("data"))).first()[0] or 0
        bucket = F.pmod(F.xxhash64("trigger"), F.lit(size // BUCKET_BYTES + 1))
        found.append(settle(small.groupBy(bucket.alias("bucket")).applyInPandas(repeated, _SPANS), "windows"))
        phrases = settle(parts.where(F.col("kinds") > largest_group).mapInPandas(_split(width, most_words, apart), _PHRASES), "phrases")
        if phrases.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _gone(size: int, lo: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which bytes of a text lie in one of the stretches."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, lo, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change)[:-1] > 0


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> str:
    """The text without every character that lost a byte."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lost = np.logical_or.reduceat(gone, starts)
    return data[~np.repeat(lost, np.diff(starts, append=len(data)))].tobytes().decode()


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for r in batch.iloc[at:at + 500].itertuples(index=False):
                kept, text, runs, passages = r.text, None, 0, 0
                if r.lo is not None:
                    data, gone = np.frombuffer(r.text, np.uint8), _gone(len(r.text), r.lo, r.string_end)
                    passages = int(np.count_nonzero(_gone(len(r.text), r.lo, r.end)))
                    kept, text = data[~gone].tobytes(), _whole_characters(data, gone)
                    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((r.doc_id, r.text_key, len(r.text), len(r.text) - len(kept), runs,
                             hashlib.sha256(kept).hexdigest(), passages, text))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256",
                                              "n_passage_bytes", "kept_text"])


def remove_repeats(docs: DataFrame, largest_group: int = LARGEST_GROUP, most_words: int | None = None,
                   apart: bool = False) -> DataFrame:
    """Return doc_id, text_key, n_bytes, n_removed, n_spans, kept_sha256, n_passage_bytes and kept_text of every row.

    Strings of ``LENGTH`` bytes count as long and, if given, so do passages of ``most_words`` words.
    With ``apart``, such passages stay, and only ``n_passage_bytes`` tells how many bytes would go with them.
    The digest is that of the remaining bytes. ``kept_text`` is null where
    nothing was repeated; a character that lost some of its bytes is left out whole.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                        F.xxhash64("text").alias("text_key"))
    ends = ["lo", "end", "string_end"]
    spans = settle(repeated_windows(texts, largest_group, most_words, apart).groupBy(*_KEY)
                   .agg(*(F.collect_list(c).alias(c) for c in ends)), "spans")
    joined = (likely(texts, spans, "text_key").alias("t").join(spans.alias("s"), _same_text("t", "s"), "left")
              .select("t.*", *(f"s.{c}" for c in ends)))
    untouched = likely(texts, spans, "text_key", False).select(
        "*", *(F.lit(None).cast("array<long>").alias(c) for c in ends))
    return joined.union(untouched).mapInPandas(
        _cut, "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "n_passage_bytes long, kept_text string")


def repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report what the removal of repeated strings takes from every document, and what short passages would add."""
    docs = read_table(spark, base_dir, "documents")
    return remove_repeats(docs, most_words=PASSAGE_WORDS, apart=True).drop("kept_text", "text_key")


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without their repeated strings and passages; a character cut in two goes whole.

    All rows and columns stay, whatever the columns are named. ``n_chars``, if
    present, follows the new text. Null texts stay null.
    """
    kept = remove_repeats(docs, most_words=PASSAGE_WORDS).where("n_removed > 0").select(*_KEY, "kept_text").dropDuplicates(_KEY)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    text = F.coalesce("k.kept_text", "d.row.text")
    row = F.col("d.row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return rows.alias("d").join(kept.alias("k"), _same_text("d", "k"), "left").select(row.alias("row")).select("row.*")
