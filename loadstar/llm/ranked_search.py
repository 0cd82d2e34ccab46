"""Find the documents that match each query text best, with a trie of document terms.

Only terms that some query holds matter, so each document is first reduced to
its counts of those terms. The reduced documents, their terms ordered from
frequent to rare, share the paths of a trie (an FP-tree): a node is a run of
documents that begin with the same terms. Each node knows the largest count of
every term below it and the smallest length norm; together they bound the score
of every document below it, for all queries at once. The trie is walked depth
first, and a branch is left as soon as it cannot beat a query's best documents
so far. Small nodes are scored in one matrix product.

Every task walks tries of its own documents and keeps the best few a query;
these meet in a ranking. Queries are taken in blocks of bounded size, each
against all documents, so what tasks share does not grow with the queries.

Null texts, and texts or queries without a term, match nothing. Rows that
repeat are ranked one by one, the smaller id first. A document's length only
matters while its terms are counted; its reduced form is no longer than a block's terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.tables import read_table, settle

RESULTS = 10
BLOCK_TERMS = 100_000
TRIE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 64
# Weight of a document's length in its norm, in hundredths, and the largest score of one term at weight one.
LENGTH_SHARE = 90
TERM_SCALE = 1_000_000_000

_IS_TERM = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
# Maps capitals to small letters and everything that separates terms to a blank.
_FOLD = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if b in _IS_TERM else 0x20 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split() if text else []


def term_score(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Score of ``tf`` occurrences in documents with length norm ``norm``, at weight one."""
    return (TERM_SCALE * tf) // (1000 * tf + 8 * norm)


def reduce_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and the counts of those in ``vocabulary`` (by their numbers)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = terms_of(text)
                held = Counter(map(known, found))
                held.pop(None, None)
                sizes.append(len(found))
                terms.append(np.fromiter(held.keys(), np.int32, len(held)))
                counts.append(np.fromiter(held.values(), np.int32, len(held)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "terms": terms, "counts": counts})

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(reduce, "doc_id long, n long, terms array<int>, counts array<int>"))


class Queries:
    """A block of queries: term weights, one column a query, terms ordered from frequent to rare."""

    def __init__(self, items: list, queries: list[list[int]], frequency: np.ndarray, n_docs: int, n_terms: int):
        self.items, self.n_docs, self.n_terms = items, n_docs, n_terms
        order = np.argsort(-frequency, kind="stable")
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency]
        # Doubles hold these whole numbers exactly, and make the products fast.
        self.weights = np.zeros((len(order), len(items)))
        for column, terms in enumerate(queries):
            for t in terms:
                self.weights[self.place[t], column] = weight[t]
        if self.weights.sum(axis=0).max(initial=0) * (TERM_SCALE // 1000) >= 2**53:
            raise ValueError("a query has too many terms to be scored exactly")

    def norm(self, n: int) -> int:
        """Length norm of a document of ``n`` terms: 100 at the mean length."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * n * self.n_docs // self.n_terms


class DocumentTrie:
    """Reduced documents in the order of their term paths, so that every trie node is a run of them."""

    def __init__(self, batch: pd.DataFrame, queries: Queries):
        paths, counts = [], []
        for terms, tf in zip(batch["terms"], batch["counts"]):
            place = queries.place[np.asarray(terms, np.int64)]
            order = np.argsort(place)
            paths.append(place[order])
            counts.append(np.asarray(tf, np.int64)[order])
        # Big-endian bytes sort like the paths themselves.
        order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.ids = batch["doc_id"].to_numpy(np.int64)[order]
        norms = [queries.norm(int(n)) for n in batch["n"]]
        self.norms = np.array(norms, np.int64)[order]
        self.paths = [paths[i] for i in order]
        lengths = np.array([len(p) for p in self.paths])
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.terms = np.concatenate(self.paths)
        self.counts = np.concatenate([counts[i] for i in order])

    def bounds(self, first: int, last: int, size: int) -> np.ndarray:
        """No document of the node scores more than this for a term, whatever the term."""
        span = slice(self.starts[first], self.starts[last])
        most = np.zeros(size, np.int64)
        np.maximum.at(most, self.terms[span], self.counts[span])
        return term_score(most, self.norms[first:last].min())

    def scores(self, first: int, last: int, size: int) -> np.ndarray:
        """Score of every document of the node (rows) for every term (columns), at weight one."""
        span = slice(self.starts[first], self.starts[last])
        rows = np.repeat(np.arange(last - first), np.diff(self.starts[first:last + 1]))
        out = np.zeros((last - first, size))
        out[rows, self.terms[span]] = term_score(self.counts[span], self.norms[first:last][rows])
        return out

    def children(self, first: int, last: int, depth: int) -> tuple[list[tuple[int, int]], int]:
        """The node's documents split by the first term in which they differ, and that term's depth."""
        low, high = self.paths[first], self.paths[last - 1]
        shared = min(len(low), len(high))
        differing = np.flatnonzero(low[depth:shared] != high[depth:shared])
        depth = depth + int(differing[0]) if len(differing) else shared
        step = np.array([p[depth] if len(p) > depth else -1 for p in self.paths[first:last]])
        edges = [first, *(np.flatnonzero(np.diff(step)) + first + 1).tolist(), last]
        return list(zip(edges, edges[1:])), depth


class BestDocuments:
    """The best documents of every query seen so far by one task."""

    def __init__(self, queries: Queries, keep: int):
        self.queries, self.keep = queries, keep
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries.items]
        # A document must reach this score to matter; ties are settled by the id.
        self.least = np.ones(len(queries.items))

    def search(self, trie: DocumentTrie) -> None:
        """Walk the trie depth first, leaving a branch to the queries that it can still serve."""
        size = len(self.queries.place)
        stack = [(0, len(trie.ids), 0, np.arange(len(self.queries.items)))]
        while stack:
            first, last, depth, active = stack.pop()
            bound = trie.bounds(first, last, size)
            held = np.flatnonzero(bound)
            reach = bound[held] @ self.queries.weights[np.ix_(held, active)]
            active = active[reach >= self.least[active]]
            if not len(active):
                continue
            if last - first > LEAF_DOCUMENTS:
                nodes, below = trie.children(first, last, depth)
                if len(nodes) > 1:
                    stack.extend((a, b, below, active) for a, b in nodes)
                    continue
                # Documents with equal paths cannot be split further; they are scored a leaf at a time.
                for at in range(first, last, LEAF_DOCUMENTS):
                    self._score(trie, at, min(at + LEAF_DOCUMENTS, last), active, held)
            else:
                self._score(trie, first, last, active, held)

    def _score(self, trie: DocumentTrie, first: int, last: int, active: np.ndarray, held: np.ndarray) -> None:
        size = len(self.queries.place)
        scores = trie.scores(first, last, size)[:, held] @ self.queries.weights[np.ix_(held, active)]
        for column in np.flatnonzero((scores >= self.least[active]).any(axis=0)):
            query = active[column]
            rows = np.flatnonzero(scores[:, column] >= self.least[query])
            found = [(-int(scores[r, column]), int(trie.ids[first + r])) for r in rows]
            best = self.best[query] = sorted(self.best[query] + found)[:self.keep]
            if len(best) == self.keep:
                self.least[query] = -best[-1][0]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame([(item, doc, -score) for item, best in zip(self.queries.items, self.best)
                             for score, doc in best], columns=["item", "doc_id", "score"])


def search_block(docs: DataFrame, items: list[tuple[object, bytes | None]], keep: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task for the texts in ``items`` (number, text)."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    wanted = [[vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms_of(text))] for _, text in items]
    reduced = settle(reduce_documents(docs, vocabulary), "reduced_documents")
    n_docs, n_terms = reduced.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, df in reduced.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        frequency[term] = df
    shared = spark.sparkContext.broadcast(Queries([i for i, _ in items], wanted, frequency, n_docs, max(n_terms, 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestDocuments(shared.value, keep)
        for batch in batches:
            for at in range(0, len(batch), TRIE_DOCUMENTS):
                best.search(DocumentTrie(batch.iloc[at:at + TRIE_DOCUMENTS], shared.value))
        yield best.rows()

    return reduced.where(F.size("terms") > 0).mapInPandas(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = RESULTS) -> DataFrame:
    """Return item_id, rank, doc_id and score: the ``keep`` best documents of every row of ``items``.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. Documents without a score above 0 are left out. Items that
    repeat an id are searched as one text each and ranked under separate numbers.
    """
    numbered = settle(items.select(F.monotonically_increasing_id().alias("item"), "item_id",
                                   F.col("text").cast("binary").alias("text")), "search_items")
    found, block, size = [], [], 0
    for item, _, text in numbered.toLocalIterator():
        block.append((item, bytes(text) if text is not None else None))
        size += len(set(terms_of(text and bytes(text))))
        if size >= BLOCK_TERMS:
            found.append(search_block(docs, block, keep))
            block, size = [], 0
    if block or not found:
        found.append(search_block(docs, block, keep))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    best_first = [F.desc("score"), F.asc("doc_id")]
    # Two steps, so that no task ranks the finds of all tasks for one item.
    part = F.row_number().over(Window.partitionBy("item", F.expr("pmod(doc_id, 64)")).orderBy(*best_first))
    hits = hits.withColumn("part", part).where(F.col("part") <= keep)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*best_first))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= keep)
            .join(numbered.select("item", "item_id"), "item")
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
