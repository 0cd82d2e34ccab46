"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, capitalised words inside a sentence and units
after a number turn into typed placeholders, and other words are lower-cased.
Windows of template tokens are joined by hash. Windows with placeholders are
joined by their exact tokens as well, and those with few other words only so.
An item shorter than a window is one window as a whole. The values behind the
placeholders must then map one to one: a value of the item always stands for
the same value in one copy of the item. A document may hold several copies, so
matches belong together only if they are shifted alike against the item, up to
a window's length. A document leaks an item when it holds enough of the item's
windows, in all copies together or at a single shift.

Null and empty texts match nothing. An item of one word is found in every text
that holds the word. Repeated rows are reported once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.tables import read_table, settle
from loadstar.llm.textbytes import SpanHash, lower_ascii, spans, text_blocks, windows

WINDOW = 8
MIN_WORDS = 5
MIN_SHARE = 0.3
FILTER_BITS = 1 << 24
UNITS = ("mm cm m km g kg mg t l ml s min h hours minutes seconds days percent dollars euros miles feet inches "
         "metres meters litres liters grams pounds")

_WORD = np.zeros(256, np.int8)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_SCHEMA = "id long, at long, window long, slots array<long>"


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(UNITS.encode(), np.uint8)
    return SpanHash(data)(*spans(_WORD[data]))


def _templates(texts: list, short: list[int] | None, wanted: np.ndarray | None
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Owning text, position, hash and token values of windows; see ``template_windows``."""
    units = _unit_hashes()
    for first, _, data, offsets in text_blocks(texts):
        starts, ends = spans(_WORD[data])
        if not len(starts):
            continue
        raw = SpanHash(lower_ascii(data))(starts, ends)
        owner = np.searchsorted(offsets, starts, "right") - 1
        opening = np.searchsorted(starts, offsets)
        inner = np.arange(len(starts)) > opening[owner]
        head, before = data[starts], data[np.maximum(starts - 2, 0)]
        number = (head >= 48) & (head <= 57)
        name = inner & (head >= 65) & (head <= 90) & (data[starts - 1] == 32) & ((_WORD[before] == 1) | (before == 44))
        unit = inner & np.isin(raw, units) & np.roll(number, 1)
        kind = np.select([number, name, unit], [1, 2, 3], 0)
        token = np.where(kind > 0, kind.astype(np.uint64), raw)
        values = raw if short is not None else np.where(kind > 0, raw, np.uint64(0))
        for n in [*(range(1, WINDOW) if short is None else short), WINDOW]:
            if len(starts) < n:
                continue
            inside = owner[n - 1:] == owner[:len(owner) - n + 1]
            if short is None and n < WINDOW:
                inside &= np.diff(opening)[owner[:len(inside)]] == n
            filled = np.convolve(kind > 0, np.ones(n, np.int64), "valid")
            for tokens, good in ((token, inside & (n - filled >= MIN_WORDS)), (raw, inside & ((filled > 0) | (n < MIN_WORDS)))):
                at = np.flatnonzero(good)
                if not len(at):
                    continue
                window = windows(tokens, n)[at]
                if wanted is not None:
                    bit = window % np.uint64(FILTER_BITS)
                    hit = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    at, window = at[hit], window[hit]
                yield (first + owner[at], at - opening[owner[at]], window,
                       np.lib.stride_tricks.sliding_window_view(values, n)[at])


def template_windows(texts: DataFrame, short: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of an (id, text) table, as templates and, where they hold placeholders, as exact tokens.

    Without ``short`` the texts are items: one shorter than a window is a
    window of its own, and ``slots`` holds the values behind placeholders.
    With it they are documents: ``short`` lists the lengths of such items,
    ``slots`` holds all values, and the bit filter ``wanted`` drops windows no
    item has.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for owner, at, window, slots in _templates(batch["text"].tolist(), short, shared.value):
                if len(owner):
                    yield pd.DataFrame({"id": ids[owner], "at": at, "window": window.view(np.int64),
                                        "slots": list(slots.view(np.int64))})

    return texts.select("id", F.col("text").cast("binary").alias("text")).mapInPandas(emit, _SCHEMA)


def _bit_filter(items: DataFrame) -> np.ndarray:
    """One bit per hashed window; its size is fixed whatever the number of items."""
    cells = (items.select(F.expr(f"((window % {FILTER_BITS}) + {FILTER_BITS}) % {FILTER_BITS}").alias("bit"))
             .groupBy(F.expr("bit div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(bit % 8 as int)))").alias("v"))
             .toPandas())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[cells["byte"].to_numpy(np.int64)] = cells["v"].to_numpy(np.uint8)
    return out


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, item_id and the share of the item's windows found, for every leak."""
    items = settle(template_windows(benchmark.select(F.col("item_id").alias("id"), "text")), "items")
    # Windows that match with other values are also counted by themselves, lest those that cannot outweigh them.
    loose = lambda slots: F.expr(f"size(filter({slots}, v -> v = 0)) >= {MIN_WORDS}")
    size = items.groupBy("id").agg(F.countDistinct("at").alias("size"), F.countDistinct(F.when(loose("slots"), F.col("at"))).alias("loose_size")).withColumnRenamed("id", "item_id")
    short = [r[0] for r in items.select(F.size("slots")).distinct().collect() if r[0] < WINDOW]
    found = template_windows(docs.select(F.col("doc_id").alias("id"), "text"), short, _bit_filter(items))
    matches = (found.select(F.col("id").alias("doc_id"), F.col("at").alias("place"), "window", F.col("slots").alias("there"))
               .join(items.withColumnsRenamed({"id": "item_id", "slots": "here"}), "window")
               .select("doc_id", "item_id", "at", (F.col("place") - F.col("at")).alias("offset"), "here", "there"))
    pair = Window.partitionBy("doc_id", "item_id")
    jump = F.col("offset") - F.lag("offset").over(pair.orderBy("offset")) > WINDOW
    matches = (matches.repartition("doc_id", "item_id").distinct().withColumn("jump", F.coalesce(jump.cast("int"), F.lit(0)))
               .withColumn("copy", F.sum("jump").over(pair.orderBy("offset"))))
    values = matches.select("doc_id", "item_id", "at", "offset", "copy", loose("here").alias("loose"),
                            F.explode(F.expr("filter(arrays_zip(here, there), v -> v.here <> 0) || array(null)")).alias("v"))
    value = lambda within: Window.partitionBy("doc_id", "item_id", within, "v.here")
    clash = lambda within: F.coalesce(
        F.min("v.there").over(value(within)) != F.max("v.there").over(value(within)), F.lit(False))
    windows_found = (values.withColumn("torn", clash("offset")).withColumn("mixed", clash("copy"))
                     .groupBy("doc_id", "item_id", "offset", "at", "loose").agg(F.max("torn").alias("torn"), F.max("mixed").alias("mixed")))
    most = lambda single, all_copies: F.greatest(F.max(single), F.size(F.array_distinct(F.flatten(F.collect_list(all_copies)))))
    return (windows_found.groupBy("doc_id", "item_id", "offset")
            .agg(F.count_if(~F.col("torn")).alias("aligned"), F.count_if(~F.col("torn") & F.col("loose")).alias("aligned_loose"),
                 F.collect_set(F.when(~F.col("mixed") & F.col("loose"), F.col("at"))).alias("sound_loose"),
                 F.collect_set(F.when(~F.col("mixed"), F.col("at"))).alias("sound"))
            .groupBy("doc_id", "item_id")
            .agg(most("aligned", "sound").alias("n_windows"), most("aligned_loose", "sound_loose").alias("n_loose"))
            .join(size, "item_id")
            .withColumn("share", F.greatest(F.col("n_windows") / F.col("size"), F.try_divide("n_loose", "loose_size"))).where(F.col("share") >= MIN_SHARE)
            .select("doc_id", "item_id", "n_windows", "share"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the benchmark items that each document leaks."""
    return leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that leak no benchmark item."""
    bad = leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
