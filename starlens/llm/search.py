"""Ranked search of all documents for the words of a set of queries.

Documents are scored by how rare and how frequent the query's terms are in them,
in integers. An index keeps, for each document, the terms that any query asks
for. It is searched in segments: the documents of a segment are put next to
similar ones, so that the documents holding a term fall into blocks of similar
documents. A block is summed up by the largest weight of every term in it, which
bounds the score of each document there; blocks whose bound is below the scores
already found are passed over, so the result is that of scoring everything.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.corpus import read_table
from starlens.llm.words import LOWER_ALPHANUMERIC, recoded, slices, split_words
from starlens.storage import new_folder

#: Best documents returned for each query.
TOP = 20

#: Queries are searched in groups of about this much text, each with an index of
#: its own, so that tasks hold a bounded set of terms.
QUERY_BYTES = 8 << 20

#: Entries (documents times their terms) searched together; bounds a task's memory.
SEGMENT_ENTRIES = 4_000_000

#: Groups of similar documents in a segment, and so blocks of a term at most.
GROUPS = 16

#: Terms of fewer documents in a segment than this are one block, scored at once.
SMALL_LIST = 256

#: Score of a term: saturation and length normalisation as parts of 1000.
_SCALE = 1_000_000_000


def _terms(texts: pa.Array):
    return split_words(recoded(texts, LOWER_ALPHANUMERIC))


def _postings(vocabulary: pa.Array, text_name: str) -> Callable:
    """Turns documents into their length and the query terms in them with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        for batch in batches:
            for first, texts in slices(batch.column(text_name)):
                words = _terms(texts)
                lengths = np.diff(words.bounds)
                number = pc.fill_null(pc.index_in(words.vocabulary, vocabulary), -1).to_numpy()
                term = number[words.index] if len(words.index) else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(len(texts)), lengths)[term >= 0]
                entry, counts = np.unique(doc * size + term[term >= 0], return_counts=True)
                ends = np.searchsorted(entry, np.arange(len(texts) + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, len(texts)),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(entry % max(size, 1), pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                    ],
                    names=["id", "length", "terms", "counts"],
                )

    return run


def _document_counts(size: int) -> Callable:
    """Per term the documents that hold it; at -1 the documents with terms, at -2 all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            totals[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            totals[-1] += np.count_nonzero(lengths)
            totals[-2] += lengths.sum()
        term = np.concatenate([np.arange(size), [-2, -1]])
        yield pa.RecordBatch.from_pydict({"term": term[totals > 0], "n": totals[totals > 0]})

    return run


class Queries(NamedTuple):
    """What a task needs to know: each query's terms and their weights, and corpus totals."""

    names: list
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    by_term: dict[int, list[int]]
    order: np.ndarray
    documents: int
    words: int
    size: int


def _queries(names: list, texts: list[list[int]], size: int, totals: dict[int, int]) -> Queries:
    documents, words = totals.get(-1, 0), totals.get(-2, 0)
    rarity = np.zeros(size, np.int64)
    for term in range(size):
        n = totals.get(term, 0)
        rarity[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) if n else 0
    terms, weights, by_term = [], [], {}
    for query, numbers in enumerate(texts):
        distinct, repeats = np.unique(np.array(numbers, np.int64), return_counts=True)
        there = rarity[distinct] > 0
        terms.append(distinct[there])
        weights.append(repeats[there] * rarity[distinct[there]])
        for term in distinct[there].tolist():
            by_term.setdefault(term, []).append(query)
    # The rarest first: few documents hold them and they score most.
    order = np.array(sorted(by_term, key=lambda t: -rarity[t]), np.int64)
    return Queries(names, terms, weights, by_term, order, documents, words, size)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + lengths[i] - 1`` of all i in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Segment:
    """Documents with their terms, ordered so that similar ones share a group."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, queries: Queries):
        long_by = 75 + 25 * lengths * queries.documents // max(queries.words, 1)
        scores = _SCALE * counts // (1000 * counts + 12 * np.repeat(long_by, np.diff(bounds)))
        group = self._groups(bounds, terms, scores, queries.size)
        order = np.argsort(group, kind="stable")
        sizes = np.diff(bounds)[order]
        moved = _ranges(bounds[:-1][order], sizes)
        self.ids, self.group = ids[order], group[order]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.terms, self.scores = terms[moved], scores[moved]
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), sizes)[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(queries.size + 1))
        self.highest = np.zeros(queries.size, np.int64)
        np.maximum.at(self.highest, self.terms, self.scores)

    @staticmethod
    def _groups(bounds: np.ndarray, terms: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
        """Puts each document to the most similar of ``GROUPS`` documents spread over the segment."""
        docs = len(bounds) - 1
        best, group = np.zeros(docs), np.zeros(docs, np.int64)
        # Frequent terms say little about what a document is like.
        value = scores / (1.0 + np.bincount(terms, minlength=size)[terms])
        for number, centre in enumerate(np.linspace(0, docs - 1, min(GROUPS, docs)).astype(np.int64)):
            like = np.zeros(size)
            like[terms[bounds[centre] : bounds[centre + 1]]] = scores[bounds[centre] : bounds[centre + 1]]
            sums = np.concatenate([[0], np.cumsum(value * like[terms])])
            closeness = sums[bounds[1:]] - sums[bounds[:-1]]
            group[closeness > best] = number
            best = np.maximum(best, closeness)
        return group

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """The holders of ``term``, where each block of them starts, and the blocks' summaries.

        A summary is the highest score of every term within the block.
        """
        holders = self.holders[self.lists[term] : self.lists[term + 1]]
        if len(holders) < SMALL_LIST:
            return holders, np.array([0, len(holders)]), None
        starts = np.flatnonzero(np.diff(self.group[holders], prepend=-1))
        sizes = self.bounds[holders + 1] - self.bounds[holders]
        entries = _ranges(self.bounds[holders], sizes)
        block = np.repeat(np.repeat(np.arange(len(starts)), np.diff([*starts, len(holders)])), sizes)
        summary = np.zeros((len(starts), len(self.lists) - 1), np.int64)
        np.maximum.at(summary.reshape(-1), block * summary.shape[1] + self.terms[entries], self.scores[entries])
        return holders, np.append(starts, len(holders)), summary

    def score(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of ``docs`` for a query with ``weights`` per term."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        entries = _ranges(self.bounds[docs], sizes)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # Every document here holds a term, so no range is empty.
        return np.add.reduceat(weights[self.terms[entries]] * self.scores[entries], starts)


class Best:
    """The highest-scoring documents of one query so far; equal scores by smaller id."""

    def __init__(self, top: int):
        self.top = top
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score that can still get a document among the best."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


def search_segment(segment: Segment, queries: Queries, best: list[Best]) -> int:
    """Adds the segment's documents to the ``best`` of each query; returns the blocks passed over."""
    # What the terms not yet looked at can add to a score at most.
    left = [int(segment.highest[t] @ w) for t, w in zip(queries.terms, queries.weights)]
    seen = [np.zeros(0, np.int64)] * len(left)
    skipped = 0
    for term in queries.order.tolist():
        if segment.lists[term] == segment.lists[term + 1]:
            continue
        asking = [q for q in queries.by_term[term] if left[q] >= best[q].needed]
        if not asking:
            continue
        holders, starts, summary = segment.blocks(term)
        for q in asking:
            terms, weights = queries.terms[q], queries.weights[q]
            docs = holders
            if summary is not None:
                open_blocks = summary[:, terms] @ weights >= best[q].needed
                skipped += int((~open_blocks).sum())
                docs = holders[np.repeat(open_blocks, np.diff(starts))]
            docs = np.setdiff1d(docs, seen[q], assume_unique=True)
            if len(docs):
                wide = np.zeros(queries.size, np.int64)
                wide[terms] = weights
                best[q].add(segment.ids[docs], segment.score(docs, wide))
                seen[q] = np.append(seen[q], docs)
            left[q] -= int(segment.highest[term] * weights[np.searchsorted(terms, term)])
    return skipped


def _search(shared, top: int) -> Callable:
    """Searches a task's share of the index and returns its best documents per query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [Best(top) for _ in queries.names]
        held, entries = [], 0

        def finish():
            table = pa.Table.from_batches(held).combine_chunks()
            terms, counts = (table[n].combine_chunks() for n in ("terms", "counts"))
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())])
            segment = Segment(
                table["id"].to_numpy(), table["length"].to_numpy(), bounds,
                terms.flatten().to_numpy(), counts.flatten().to_numpy(), queries,
            )
            search_segment(segment, queries, best)

        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
            if len(batch):
                held.append(batch)
                entries += len(batch.column("terms").flatten())
            if entries >= SEGMENT_ENTRIES:
                finish()
                held, entries = [], 0
        if held:
            finish()
        for name, found in zip(queries.names, best):
            if len(found.ids):
                yield pa.RecordBatch.from_pydict(
                    {"query": pa.array([name] * len(found.ids), pa.int64()), "id": found.ids, "score": found.scores}
                )

    return run


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``top`` highest-scoring documents for each query: (query, rank, id, score).

    Terms are runs of letters, digits and characters beyond ASCII, compared
    without regard to the case of A-Z; a query's repeated terms count again. Only
    scores above 0 are returned, equal ones by ascending id. Both ids are
    integers. A null or empty text has no terms: such a document is never found,
    such a query finds nothing. Rows that repeat a document's id are documents of
    their own; rows that repeat a query's id are one query with all their texts.
    Other columns are ignored.

    Reads the documents once for every ``QUERY_BYTES`` of queries.
    """
    spark = docs.sparkSession
    asked = queries.select(
        F.col(query_id_column).cast("long").alias("id"), F.col(query_text_column).alias("text")
    ).where("text IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(1, -(-size // QUERY_BYTES))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = None
    for part in range(parts):
        # About QUERY_BYTES, as ids spread the queries evenly.
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").toArrow()
        hits = _search_part(spark, texts, rows, top)
        found = hits if found is None else found.union(hits)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query", "rank", "id", "score")
    )


def _search_part(spark: SparkSession, texts: DataFrame, rows: pa.Table, top: int) -> DataFrame:
    words = _terms(pc.cast(rows["text"].combine_chunks(), pa.string()))
    vocabulary = words.vocabulary
    by_query: dict = {}
    for row, name in enumerate(rows["id"].to_pylist()):
        by_query.setdefault(name, []).extend(words.index[words.bounds[row] : words.bounds[row + 1]].tolist())
    folder = new_folder(spark, "search-index")
    texts.mapInArrow(
        _postings(vocabulary, "text"), "id long, length long, terms array<int>, counts array<long>"
    ).write.parquet(folder)
    index = spark.read.parquet(folder)
    counts = index.mapInArrow(_document_counts(len(vocabulary)), "term long, n long")
    # One row per term of the queries.
    totals = {r[0]: r[1] for r in counts.groupBy("term").agg(F.sum("n")).collect()}
    queries = _queries(list(by_query), list(by_query.values()), len(vocabulary), totals)
    return index.mapInArrow(_search(spark.sparkContext.broadcast(queries), top), "query long, id long, score long")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each item of ``benchmark``."""
    found = search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
