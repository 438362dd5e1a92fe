"""Ranked lexical search of many queries at once, by two trees of coordinate maxima.

A document's coordinate for a term is the term's share of its score, and a query's is how often it
holds the term, so a score is the product of two vectors. Queries and documents lie in trees whose
nodes hold the largest value of each coordinate below them. The product of two nodes' maxima
bounds the scores of all their pairs. If it is below the weakest k-th score of the node's queries,
the whole batch is skipped, and no result can be lost by it.

Scores are whole numbers. With N documents that hold a term, L terms in all, n in the document, df
documents holding the term and tf occurrences there, a term's weight is
w = floor(1000 ln((2N + 2) / (2df + 1))), a document's length factor is m = 25 + 75nN div L, and the
term adds w (10^9 tf div (1000 tf + 8m)) for each time the query has it.

A term is a longest run of digits, letters and characters beyond ASCII, with A to Z in lower case.
The queries are read in batches of about a megabyte of text, which bounds what a task is sent.
Each batch reads all documents. Documents without a term, null and empty ones too, are never found.
Queries without a known term find nothing. Equal query rows count once; rows that share an id but
not a text are ranked apart. Equal scores are in ascending `doc_id`, null last, and repeated
documents are all ranked. No documents or no queries give no rows. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout.llm.frames import staged, table
from closeout.llm.tokens import Words, chunks, words_of

TOP = 10
BATCH_BYTES = 1_000_000
QUERY_NODE, QUERY_LEAF = 32, 8
DOC_NODE, DOC_LEAF = 256, 16
BLOCK_DOCS = 4096
FIRST_BLOCKS = 16
LAST = 2**63 - 1
VECTORS = ("block bigint, ids array<bigint>, sizes array<bigint>, row array<int>, term array<int>, tf array<int>, "
           "held array<int>, df array<int>")
HITS = "query int, item_id bigint, doc_id bigint, score bigint"
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def term_counts(w: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, positions in the sorted vocabulary, and counts of the known terms of each text."""
    term = np.minimum(np.searchsorted(vocabulary, w.hashes), max(0, len(vocabulary) - 1))
    known = vocabulary[term] == w.hashes if len(vocabulary) else np.zeros(len(w.hashes), dtype=bool)
    pairs, counts = np.unique(w.text_of[known] * max(1, len(vocabulary)) + term[known], return_counts=True)
    return *np.divmod(pairs, max(1, len(vocabulary))), counts


class Queries:
    """One batch of queries, as counts of the terms of their own vocabulary."""

    def __init__(self, rows: pa.Table) -> None:
        w = words_of(rows["text"].combine_chunks(), lower=True, gaps=_GAPS)
        self.ids = rows["item_id"].to_pylist()
        self.vocabulary = np.unique(w.hashes)
        self.row, self.term, self.count = term_counts(w, self.vocabulary)

    def nodes(self, df: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The tree's nodes above its leaves: each one's queries, terms and matrix of counts.

        Queries with the same most common term, mostly of one language, lie side by side.
        """
        common = np.zeros(len(self.ids), dtype=np.int64)
        order = np.lexsort((df[self.term], self.row))
        common[self.row[order]] = self.term[order]
        order = np.argsort(common, kind="stable")
        for at in range(0, len(order), QUERY_NODE):
            members = order[at:at + QUERY_NODE]
            place = np.full(len(self.ids), -1)
            place[members] = np.arange(len(members))
            inside = place[self.row] >= 0
            terms, column = np.unique(self.term[inside], return_inverse=True)
            counts = np.zeros((len(members), len(terms)))
            counts[place[self.row[inside]], column] = self.count[inside]
            yield members, terms, counts


def vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of documents as sparse counts of the queries' terms, stored once."""
    sent = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                for at in range(0, part.num_rows, BLOCK_DOCS):
                    block = part.slice(at, BLOCK_DOCS)
                    w = words_of(block["text"], lower=True, gaps=_GAPS)
                    row, term, tf = term_counts(w, sent.value)
                    held, df = np.unique(term, return_counts=True)
                    columns = [block["doc_id"].cast(pa.int64()), pa.array(w.counts), *(pa.array(c.astype(np.int32)) for c in (row, term, tf, held, df))]
                    yield pa.RecordBatch.from_arrays([pa.array([0]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns)],
                                                     names=["block", "ids", "sizes", "row", "term", "tf", "held", "df"])

    return staged(docs.select("doc_id", "text").mapInArrow(count, VECTORS).withColumn("block", F.monotonically_increasing_id()), "search_vectors")


class Best:
    """The highest-scoring documents of each query so far; a query's bar is the least score that can still enter."""

    def __init__(self, bars: np.ndarray, k: int) -> None:
        self.k, self.bars = k, bars.copy()
        self.ids = [np.zeros(0, dtype=np.int64) for _ in bars]
        self.scores = [np.zeros(0, dtype=np.int64) for _ in bars]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enter = scores >= self.bars[query]
        ids, scores = np.append(self.ids[query], ids[enter]), np.append(self.scores[query], scores[enter].astype(np.int64))
        top = np.lexsort((ids, -scores))[:self.k]
        self.ids[query], self.scores[query] = ids[top], scores[top]
        if len(top) == self.k:
            self.bars[query] = max(self.bars[query], scores[top[-1]])


def search_block(best: Best, nodes: list, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
    """Visit the pairs of query nodes and document nodes whose bound reaches a bar."""
    heaviest = np.zeros(len(ids), dtype=np.int64)
    order = np.lexsort((value, row))
    heaviest[row[order]] = term[order]
    order = np.argsort(heaviest, kind="stable")  # documents with the same heaviest term lie side by side
    place = np.argsort(order)
    height = -(-len(ids) // DOC_NODE) * DOC_NODE
    for members, terms, counts in nodes:
        column = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        inside = terms[column] == term
        exact = counts.sum(axis=1).max() * value[inside].max(initial=0) < 2**53
        kind = np.float64 if exact else np.int64
        weights = np.zeros((height, len(terms)), dtype=kind)
        weights[place[row[inside]], column[inside]] = value[inside]
        counts = counts.astype(kind)
        leaves = weights.reshape(-1, DOC_LEAF, len(terms)).max(axis=1)
        tops = leaves.reshape(-1, DOC_NODE // DOC_LEAF, len(terms)).max(axis=1)
        open_tops = tops @ counts.max(axis=0) >= best.bars[members].min()
        open_leaves = np.flatnonzero(np.repeat(open_tops, DOC_NODE // DOC_LEAF))
        for at in range(0, len(members), QUERY_LEAF):
            some = slice(at, at + QUERY_LEAF)
            bound = leaves[open_leaves] @ counts[some].max(axis=0)
            near = open_leaves[bound >= best.bars[members[some]].min()]
            rows = (near[:, None] * DOC_LEAF + np.arange(DOC_LEAF)).ravel()
            rows = rows[rows < len(ids)]
            for query, scores in zip(members[some], counts[some] @ weights[rows].T, strict=True):
                best.add(query, ids[order[rows]], scores)


def search(blocks: DataFrame, queries: Queries, df: np.ndarray, held: int, terms: int, bars: np.ndarray, k: int) -> DataFrame:
    """Each task's best documents of each query; the bars are scores that k documents are known to reach."""
    weight = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)
    sent = blocks.sparkSession.sparkContext.broadcast((queries.ids, list(queries.nodes(df)), weight, bars))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, nodes, weight, bars = sent.value
        best = Best(bars, k)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes, row, term, tf = (batch[c].slice(i, 1).flatten() for c in ("ids", "sizes", "row", "term", "tf"))
                ids, sizes, row, term, tf = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (ids.fill_null(LAST), sizes, row, term, tf))
                length = 25 + 75 * sizes * held // terms
                search_block(best, nodes, ids, row, term, weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row])))
        found = np.repeat(np.arange(len(item_ids)), [len(s) for s in best.scores])
        ids = np.concatenate([*best.ids, np.zeros(0, dtype=np.int64)])
        yield pa.RecordBatch.from_arrays([
            pa.array(found.astype(np.int32)), pa.array([item_ids[q] for q in found], pa.int64()), pa.array(ids, mask=ids == LAST),
            pa.array(np.concatenate([*best.scores, np.zeros(0, dtype=np.int64)]))], names=["query", "item_id", "doc_id", "score"])

    return blocks.mapInArrow(find, HITS)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_batch(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents of each query of one batch.

    A few blocks are searched first. Their k-th scores are the bars with which all tasks start.
    """
    blocks = vectors(docs, queries)
    totals = blocks.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = (blocks.select(F.explode(F.arrays_zip("held", "df")).alias("t")).groupBy("t.held").agg(F.sum("t.df").alias("df")).toPandas())
    df = np.zeros(len(queries.vocabulary), dtype=np.int64)
    df[counts["held"].to_numpy(dtype=np.int64)] = counts["df"]
    bars = np.ones(len(queries.ids), dtype=np.int64)
    every = blocks.count() // FIRST_BLOCKS
    if every > 1:
        first = search(blocks.where(F.pmod(F.xxhash64("block"), F.lit(every)) == 0), queries, df, *totals, bars, k)
        for query, score in ranked(first, k).where(F.col("rank") == k).select("query", "score").collect():
            bars[query] = score
    return ranked(search(blocks, queries, df, *totals, bars, k), k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """Each item's k documents with the highest scores above 0: item_id, rank, doc_id, score."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    batches = size // BATCH_BYTES + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(batches))
    parts = [Queries(items.where(number == i).toArrow()) for i in range(batches)]
    return reduce(DataFrame.union, [rank_batch(docs, queries, k) for queries in parts])


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
