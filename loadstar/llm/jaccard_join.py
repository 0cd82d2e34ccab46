"""Exact near-duplicate links by a metric-space join under Jaccard distance.

A document is its set of distinct word shingles. Equal sets are joined first
and go on as one representative.

*Regions.* Single shingles serve as the first pivots. A set lies nearest to
the pivots it contains, the rarest first. The overlap that the threshold
demands bounds how many of a set's own shingles a partner can lack, and the
set is replicated to that many regions and one more. Two linked sets
therefore always meet in a region.

Many shingles of one passage give regions with the same members, of which one is
kept. Before any text is moved, bitmaps of the sets rule out most pairs: each
bit holds whether an even or odd number of shingles falls on it, so every bit in
which two bitmaps differ stands for a shingle that only one of the sets has.
Members that can still link, directly or through others, then form one region
together, so that each text is moved once.

*Recursion.* A region is joined by one task. It takes a few of its members as
pivots and measures the distance of all others to them. Members within the
threshold join a pivot's component. The rest of the region falls into the
Voronoi cells of the pivots. By the triangle inequality, the nearest pivots of
two linked sets differ in distance by at most twice the threshold, so every
member also enters the cells within that window, and cells are joined by
themselves. A cell is done once its members are in one component. Members that
pivots cannot tell apart are compared directly, but never within a component.
Regions too large for a task are cut into cells the same way by Spark, and what
stays too large is dealt out as pairs of blocks.

Null, empty and wordless texts have an empty set and link with nothing. Texts
shorter than a shingle form one shingle. Repeated rows share a component. A text
is held whole, with about 20 bytes of memory a byte, while its shingles are made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.bitfilter import BitFilter
from loadstar.llm.components import components
from loadstar.llm.tables import read_table, settle
from loadstar.llm.textbytes import SpanHash, lower_ascii, mix, text_blocks, windows, words

WORDS = 5
PERCENT = 75
COMMON_SHINGLES = 1 << 17
PIVOTS = 8
# Regions of so few members are compared directly.
LEAF = 64
# The most shingles that one task joins at once, counting those of every member.
REGION_SHINGLES = 4_000_000
# A small set counts as so many, which bounds the members of a task, too.
MEMBER_SHINGLES = 400
# How often Spark cuts a large region into cells before it deals out blocks.
CUTS = 2


def shingle_sets(texts: list) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last, data, offsets in text_blocks(texts):
        data = lower_ascii(data)
        starts, ends = words(data)
        hashes = SpanHash(data)(starts, ends)
        bounds = np.searchsorted(starts, offsets)
        runs = windows(hashes, WORDS)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo >= WORDS:
                yield np.unique(runs[lo:hi - WORDS + 1]).view(np.int64)
            else:
                yield windows(hashes[lo:hi], hi - lo).view(np.int64) if hi > lo else np.zeros(0, np.int64)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles of the corpus, sorted by hash.

    They only order the pivots, so that frequent passages come last. The
    result of the join does not depend on them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = np.concatenate([np.zeros(0, np.int64), *shingle_sets(batch["text"].tolist())])
            value, n = np.unique(shingles, return_counts=True)
            yield pd.DataFrame({"s": value[n > 2], "n": n[n > 2]})

    rows = (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "s long, n long")
            .groupBy("s").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "s").limit(COMMON_SHINGLES))
    return np.sort(rows.select("s").toPandas()["s"].to_numpy(np.int64))


def parity(shingles: np.ndarray) -> bytes:
    """Bitmap of a set: whether an odd number of its shingles falls on each bit."""
    bits = 1 << max(int(len(shingles) - 1).bit_length(), 6)
    odd = np.bincount((mix(shingles.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def can_link(n: int, bits: int, a: int, m: int, other: int, b: int) -> bool:
    """Whether two sets can be linked, judging by sizes (n, m), numbers of bits and bitmaps (a, b)."""
    if 100 * min(n, m) < PERCENT * max(n, m):
        return False
    while bits > other:
        bits //= 2
        a = (a >> bits) ^ (a & ((1 << bits) - 1))
    while other > bits:
        other //= 2
        b = (b >> other) ^ (b & ((1 << other) - 1))
    # Linked sets differ in no more than this share of the sum of their sizes.
    return (100 + PERCENT) * (a ^ b).bit_count() <= (100 - PERCENT) * (n + m)


def _signatures(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit set signature, a bitmap and the shingles whose regions it enters."""
    common = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often = common.value
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"].tolist()):
                u, n = s.view(np.uint64), len(s)
                reach = n - -(-PERCENT * n // 100) + 1 if n else 0
                at = np.minimum(np.searchsorted(often, s), max(len(often) - 1, 0))
                frequent = often[at] == s if len(often) else np.zeros(n, bool)
                order = np.lexsort((s, frequent))[:reach]
                rows.append((n, int(mix(u).sum().view(np.int64)), int(mix(u ^ np.uint64(77)).sum().view(np.int64)),
                             parity(s), s[order]))
            out = pd.DataFrame(rows, columns=["n", "s1", "s2", "parity", "pivots"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(sign, "doc_id long, n long, s1 long, s2 long, parity binary, pivots array<long>"))


def _sets(texts: DataFrame) -> DataFrame:
    """(doc, shingles) from (doc, text)."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "shingles": list(shingle_sets(batch["text"].tolist()))})

    return texts.mapInPandas(build, "doc long, shingles array<long>")


class Region:
    """The sets of one region and the components found among them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.part = np.arange(len(sets))
        self._bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        flat = np.concatenate(sets)
        _, self._term, held = np.unique(flat, return_inverse=True, return_counts=True)
        # The members that hold a shingle lie side by side.
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self._term, kind="stable")]
        self._first = np.cumsum(held) - held
        self._held = held

    def common(self, member: int) -> np.ndarray:
        """How many shingles every member shares with ``member``."""
        terms = self._term[self._bounds[member]:self._bounds[member + 1]]
        held = self._held[terms]
        start = np.repeat(self._first[terms] - (np.cumsum(held) - held), held)
        return np.bincount(self._holders[start + np.arange(len(start))], minlength=len(self.sizes))

    def _merge(self, member: int, linked: np.ndarray) -> None:
        parts = np.unique(np.append(self.part[linked], self.part[member]))
        if len(parts) > 1:
            self.part[np.isin(self.part, parts)] = parts[0]

    def _compare(self, members: np.ndarray) -> None:
        """Compare members of different components directly."""
        for i, member in enumerate(members):
            others = members[i + 1:]
            others = others[self.part[others] != self.part[member]]
            small, large = np.minimum(self.sizes[others], self.sizes[member]), np.maximum(self.sizes[others], self.sizes[member])
            others = others[100 * small >= PERCENT * large]
            if len(others):
                common = self.common(member)[others]
                whole = self.sizes[others] + self.sizes[member] - common
                self._merge(member, others[100 * common >= PERCENT * whole])

    def join(self, members: np.ndarray | None = None) -> np.ndarray:
        """Find all links among ``members`` (everyone, if not given); return each member's component."""
        if members is None:
            members = np.arange(len(self.sizes))
        if len(members) <= LEAF:
            self._compare(members)
            return self.part
        distances = np.empty((len(members), PIVOTS))
        for k, pivot in enumerate(members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]):
            common = self.common(pivot)[members]
            whole = self.sizes[members] + self.sizes[pivot] - common
            distances[:, k] = 1 - common / whole
            self._merge(pivot, members[100 * common >= PERCENT * whole])
        cells = [members[inside] for inside in window(distances).T]
        cells = [c for c in cells if len(np.unique(self.part[c])) > 1]
        if sum(map(len, cells)) > 2 * len(members) or any(len(c) == len(members) for c in cells):
            self._compare(members)
        else:
            for cell in cells:
                self.join(cell)
        return self.part


def window(distances: np.ndarray) -> np.ndarray:
    """Which pivots' cells (columns) each member (row) enters, so that linked members meet in one."""
    return distances <= distances.min(axis=1, keepdims=True) + 2 * (100 - PERCENT) / 100 + 1e-9


def _by_region(rows: DataFrame, work: Callable[[pd.DataFrame, list], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to rows that lie region by region, with the (first, last) rows of each region."""
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ends = (np.flatnonzero(np.diff(batch["region"].to_numpy())) + 1).tolist()
            if ends:
                yield work(batch.iloc[:ends[-1]], list(zip([0, *ends], ends)))
            # The last region may go on in the next batch.
            rest = batch.iloc[ends[-1] if ends else 0:]
        if rest is not None:
            yield work(rest, [(0, len(rest))])

    return rows.repartition("region").sortWithinPartitions("region").mapInPandas(stream, schema)


def _possible_links(rows: pd.DataFrame, regions: list) -> pd.DataFrame:
    """Pairs (a, b) that connect all members of a region whose bitmaps allow a link."""
    docs = rows["doc"].tolist()
    maps = [(n, 8 * len(p), int.from_bytes(p, "little")) for n, p in zip(rows["n"].tolist(), rows["parity"])]
    pairs = []
    for first, last in regions:
        apart, reached = list(range(first, last)), []
        while apart:
            at = reached.pop() if reached else apart.pop()
            near = [i for i in apart if can_link(*maps[at], *maps[i])]
            if near:
                pairs += [(docs[at], docs[i]) for i in near]
                reached += near
                taken = set(near)
                apart = [i for i in apart if i not in taken]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype=np.int64)


def _links_of(rows: pd.DataFrame, regions: list) -> pd.DataFrame:
    """Links that connect the components of every region."""
    docs, texts = rows["doc"].to_numpy(), rows["text"].tolist()
    a, b = [], []
    for first, last in regions:
        part = Region(list(shingle_sets(texts[first:last]))).join()
        moved = np.flatnonzero(part != np.arange(last - first))
        a.append(docs[first + moved])
        b.append(docs[first + part[moved]])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _join_regions(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links within regions. Texts are moved rather than their sets, which take several times the room."""
    return _by_region(members.join(texts, "doc").select("region", "doc", "text"), _links_of, "a long, b long")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, text) of the documents in ``wanted`` (doc) and of few others."""
    shared = docs.sparkSession.sparkContext.broadcast(BitFilter(wanted, "doc"))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[shared.value.passes(batch["doc"].to_numpy())]

    return (docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(pick, "doc long, text binary"))


def _enter(base: DataFrame) -> DataFrame:
    """(region, doc, n, volume) of the different sets in regions of at least two; of regions with equal members, one.

    The pivots move once, whatever the size of the corpus. What follows stays
    where its region lies, and few rows are left when they move again.
    """
    region = Window.partitionBy("region")
    return (base.where("n > 0").select("n", "s1", F.col("doc_id").alias("doc"), F.explode("pivots").alias("region"))
            .repartition("region").groupBy("region", "n", "s1").agg(F.min("doc").alias("doc"))
            .select("doc", "n", *(f.over(region).alias(c) for c, f in _measures().items())).where("size > 1")
            .select(F.xxhash64(*_measures()).alias("region"), "doc", "n", "volume").distinct())


def _measures() -> dict[str, Column]:
    """What tells a region's members from those of others, and its volume."""
    return {"size": F.count("*"), "digest": F.bit_xor(F.xxhash64("doc")), "least": F.min("doc"),
            "volume": F.sum(F.greatest("n", F.lit(MEMBER_SHINGLES)))}


def _sized(members: DataFrame) -> DataFrame:
    """Per region of at least two members: its volume. Of regions with the same members only one is listed."""
    return (members.groupBy("region").agg(*(f.alias(c) for c, f in _measures().items())).where("size > 1")
            .groupBy(*_measures()).agg(F.min("region").alias("region")).select("region", "volume"))


def _cut(members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut large regions into the cells of a few pivots each; return (new members, links with the pivots)."""
    pivots = members.groupBy("region", F.pmod(F.xxhash64("doc"), F.lit(PIVOTS)).alias("k")).agg(F.min("doc").alias("pivot"))
    sets = settle(_sets(texts.join(members.select("doc").distinct(), "doc", "left_semi")), "sets")
    own, pivot = sets.toDF("doc", "sd"), sets.toDF("pivot", "sp")
    measured = settle(
        members.join(own, "doc").join(pivots.join(pivot, "pivot"), "region")
        .withColumn("common", F.size(F.array_intersect("sd", "sp")))
        .select("region", "doc", "n", "pivot", "common", (F.size("sd") + F.size("sp") - F.col("common")).alias("whole")),
        "distances")
    near = F.expr(f"100L * common >= {PERCENT}L * whole")
    nearest = measured.groupBy("region", "doc").agg(F.min(1 - F.col("common") / F.col("whole")).alias("least"))
    cells = (measured.join(nearest, ["region", "doc"])
             .where(1 - F.col("common") / F.col("whole") <= F.col("least") + 2 * (100 - PERCENT) / 100 + 1e-9)
             .select(F.xxhash64("region", "pivot").alias("region"), "doc", "n", near.alias("near")))
    # Where all members are linked with the pivot, nothing is left to find.
    undecided = cells.groupBy("region").agg(F.bool_and("near").alias("done")).where("not done").select("region")
    return (cells.join(undecided, "region", "left_semi").drop("near"),
            measured.where(near & (F.col("doc") != F.col("pivot"))).select(F.col("doc").alias("a"), F.col("pivot").alias("b")))


def _deal_blocks(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Cut regions into blocks and make every pair of blocks a region of its own."""
    blocks = F.ceil(2 * F.col("volume") / REGION_SHINGLES).cast("int")
    placed = (members.join(regions.withColumn("blocks", blocks), "region")
              .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return placed.select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"),
                         "doc", "n")


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all linked sets that share a region."""
    found = []
    for cut in range(CUTS + 1):
        regions = settle(_sized(members), "open_regions")
        found.append(_join_regions(members.join(regions.where(F.col("volume") <= REGION_SHINGLES), "region", "left_semi"), texts))
        large = regions.where(F.col("volume") > REGION_SHINGLES)
        if large.isEmpty():
            break
        if cut == CUTS:
            found.append(_join_regions(_deal_blocks(members, large), texts))
        else:
            cells, near = _cut(members.join(large, "region", "left_semi"), texts)
            members = settle(cells, "cells")
            found.append(near)
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every document."""
    base = settle(_signatures(docs, common_shingles(docs)), "signatures")
    same = ["n", "s1", "s2"]
    classes = base.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("doc"))
    shared = settle(_enter(base), "entered")
    small = f"volume <= {REGION_SHINGLES}"
    bitmaps = base.select(F.col("doc_id").alias("doc"), "parity").dropDuplicates(["doc"])
    possible = _by_region(shared.where(small).join(bitmaps, "doc"), _possible_links, "a long, b long")
    merged = components(possible).toDF("doc", "region").join(classes.select("doc", "n"), "doc").select("region", "doc", "n")
    large = shared.where(f"not {small}").select(F.xxhash64("region").alias("region"), "doc", "n")
    members = settle(merged.union(large), "regions")
    texts = _texts(docs, members.select("doc")).dropDuplicates(["doc"])
    parts = components(_links(members, texts)).withColumnRenamed("node", "doc")
    found = classes.join(parts, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    return (base.select("doc_id", *same).join(found, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the near copies among all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
