"""Toxicity by the nearest labelled examples, with exact TF-IDF cosine similarity.

The examples are a bounded random sample of labelled documents (`max_examples`). Every word of a text
counts; a word's case and the punctuation around it do not. A word weighs
(1 + ln count) * idf * (0.5 + information), where the information is how much the examples with the
word tell about the label, so that neutral words rank neighbours last but still fill a text's length.

Three quarters of the examples lie in an inverted index whose postings are grouped into blocks of
64 examples, with each term's largest weight in each block. For a document, these maxima bound
every block's best similarity. The blocks with the highest bounds are searched first, and then all
others that can still reach the k-th neighbour found, so the result equals a full search. Rare terms
have few postings, which are read whole and enter the bounds with their exact values.

The neighbours vote with their similarity. The last quarter of the examples calibrates the votes:
a logistic curve turns them into the chance of label 1. Null and empty texts have no neighbours and
get the chance that belongs to the examples' share of toxic ones. `evidence` lists the neighbours'
ids, nearest first. Repeated documents are scored alike, texts of any length are read whole, other
columns are ignored, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.boosting import sigmoid
from closeout.llm.frames import in_split, table
from closeout.llm.tokens import Words, chunks, span_hashes, words_of

MAX_EXAMPLES = 4_000
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 4
COMMON = 32  # a term is common if one example in so many has it
TEXTS = 256
PRIOR_WEIGHT = 0.5
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def terms_of(w: Words) -> np.ndarray:
    """Each word's hash without the punctuation around it."""
    starts, ends = w.starts.copy(), w.ends.copy()
    while (off := (ends - starts > 1) & _PUNCTUATION[w.data[ends - 1]]).any():
        ends -= off
    while (off := (ends - starts > 1) & _PUNCTUATION[w.data[np.minimum(starts, len(w.data) - 1)]]).any():
        starts += off
    return span_hashes(w.data, starts, ends)


def counted_terms(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of all texts: text numbers, terms and counts, text by text."""
    text, term = w.text_of, terms_of(w)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[:len(text)])
    return text[new], term[new], np.diff(np.append(new, len(text)))


def positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several spans, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Labelled examples as unit vectors over all their terms, searched block by block."""

    def __init__(self, toxic: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        self.size, share = len(toxic), toxic.mean()
        self.terms, term = np.unique(term, return_inverse=True)
        df, bad = np.bincount(term), np.bincount(term, toxic[row])
        p = (bad + share) / (df + 1)
        information = df * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share)))
        self.weights = (np.log((1 + self.size) / (1 + df)) + 1) * (0.5 + information)
        self.unseen = (np.log(1 + self.size) + 1) * 0.5
        weight = (1 + np.log(count)) * self.weights[term]
        weight /= np.sqrt(np.bincount(row, weight**2, self.size))[row]
        self.blocks = -(-self.size // BLOCK)
        common = df * COMMON >= self.size
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.dense = np.zeros((common.sum(), self.blocks * BLOCK))
        often = common[term]
        self.dense[self.column[term[often]], row[often]] = weight[often]
        self.best = self.dense.reshape(-1, self.blocks, BLOCK).max(axis=2)
        row, term, weight = row[~often], term[~often], weight[~often]
        order = np.lexsort((row, term))
        self.row, self.weight = row[order], weight[order]
        self.bounds = np.searchsorted(term[order], np.arange(len(self.terms) + 1))

    def nearest(self, n: int, text: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of n texts the k nearest examples' rows and similarities above 0; ties go to the lower row."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        query = (1 + np.log(counts)) * np.where(known, self.weights[at], self.unseen)
        query /= np.sqrt(np.bincount(text, query**2, n))[text]
        text, at, query = text[known], at[known], query[known]
        often = self.column[at] >= 0
        shares = np.zeros((n, len(self.dense)))
        shares[text[often], self.column[at[often]]] = query[often]

        starts, ends = self.bounds[at[~often]], self.bounds[at[~often] + 1]
        posting, width = positions(starts, ends), self.blocks * BLOCK
        scores = np.bincount(np.repeat(text[~often] * width, ends - starts) + self.row[posting],
                             np.repeat(query[~often], ends - starts) * self.weight[posting], n * width).astype(float).reshape(n, width)
        bound = scores.reshape(n, self.blocks, BLOCK).max(axis=2) + shares @ self.best
        searched = bound >= np.sort(bound, axis=1)[:, -min(FIRST_BLOCKS, self.blocks)][:, None]
        found = self.completed(scores, shares, searched)
        bar = np.sort(found, axis=1)[:, -k:][:, 0] if width >= k else np.zeros(n)
        found += self.completed(scores, shares, ~searched & (bound >= bar[:, None] - 1e-9))
        bar = np.partition(found, -k, axis=1)[:, -k] if width >= k else np.zeros(n)
        nearest = []
        for near, least in zip(found, bar, strict=True):
            rows = np.flatnonzero((near >= least - 1e-12) & (near > 0))
            rows = rows[np.argsort(-near[rows].round(12), kind="stable")[:k]]
            nearest.append((rows, near[rows]))
        return nearest

    def completed(self, scores: np.ndarray, shares: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The exact similarities in the chosen blocks of each text, and 0 elsewhere."""
        found = np.zeros_like(scores)
        for block in np.flatnonzero(chosen.any(axis=0)):
            texts, inside = np.flatnonzero(chosen[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            found[texts, inside] = scores[texts, inside] + shares[texts] @ self.dense[:, inside]
        return found


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to labels, lightly drawn towards the votes themselves."""
    curve, inputs = np.array([4.0, -2.0]), np.stack([x, np.ones(len(x))], axis=1)
    start = curve.copy()
    for _ in range(30):
        chance = sigmoid(inputs @ curve)
        slope = inputs.T @ (chance - y) + 0.01 * (curve - start)
        curve = curve - np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def side_by_side(examples: pa.Table) -> pa.Table:
    """The examples with those of one language together, told by each one's most common term, and copies next to each other.

    Blocks of like examples have low bounds for all other texts.
    """
    examples = examples.sort_by("doc_id")
    sizes = np.array([len(t) for t in examples["terms"]], dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, term, df = np.unique(examples["terms"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
    common, rare = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for kind, order in ((common, np.lexsort((term, df[term], row))), (rare, np.lexsort((term, -df[term] * (df[term] > 1), row)))):
        kind[row[order]] = term[order]
    return examples.take(np.lexsort((rare, common)))


class ToxicityModel:
    """The index, its examples' ids and labels, and the curve that calibrates their votes."""

    def __init__(self, examples: pa.Table) -> None:
        examples = side_by_side(examples)
        ids, toxic = examples["doc_id"].to_numpy(), examples["toxic"].to_numpy().astype(float)
        self.share, self.curve, self.index = float((toxic.sum() + 0.5) / (len(toxic) + 1)), (4.0, -2.0), None
        sizes = np.array([len(t) for t in examples["terms"]], dtype=np.int64)
        indexed = (np.arange(len(ids)) % 4 != 3) & (sizes > 0)
        if not 0 < toxic[indexed].sum() < indexed.sum():
            return
        term = examples["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
        count = examples["counts"].combine_chunks().flatten().to_numpy()
        row, inside = np.cumsum(indexed) - 1, np.repeat(indexed, sizes)
        self.ids, self.toxic = ids[indexed], toxic[indexed]
        self.index = BlockMaxIndex(self.toxic, np.repeat(row, sizes)[inside], term[inside], count[inside])
        others = np.flatnonzero(~indexed)
        number, apart = np.cumsum(~indexed) - 1, ~inside
        votes = [vote for vote, _ in self.votes(len(others), np.repeat(number, sizes)[apart], term[apart], count[apart])]
        if 0 < toxic[others].sum() < len(others):
            self.curve = fit_curve(np.array(votes), toxic[others])

    def votes(self, n: int, text: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> list[tuple[float, list[int]]]:
        """For each of n texts the toxic share of the neighbours' votes, drawn towards that of all examples, and their ids."""
        if self.index is None:
            return [(self.share, [])] * n
        votes = []
        for first in range(0, n, TEXTS):
            a, b = np.searchsorted(text, [first, first + TEXTS])
            for rows, near in self.index.nearest(min(TEXTS, n - first), text[a:b] - first, terms[a:b], counts[a:b], k):
                votes.append((float(((near * self.toxic[rows]).sum() + PRIOR_WEIGHT * self.share) / (near.sum() + PRIOR_WEIGHT)), self.ids[rows].tolist()))
        return votes


def fit_model(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """A model of at most `max_examples` labelled documents, which fit in the driver's memory."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                text, term, n = counted_terms(words_of(part["text"], lower=True))
                ends = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), part["toxic"].cast(pa.int64()), pa.ListArray.from_arrays(ends, term.view(np.int64)),
                                                  pa.ListArray.from_arrays(ends, n)], names=["doc_id", "toxic", "terms", "counts"])

    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        count, "doc_id bigint, toxic bigint, terms array<bigint>, counts array<bigint>")
    return ToxicityModel(examples.toArrow())


def score_toxicity(docs: DataFrame, model: ToxicityModel, k: int = NEIGHBOURS) -> DataFrame:
    """Each document's id, toxicity score and neighbours."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for part in chunks(batch, "text"):
                votes = known.votes(part.num_rows, *counted_terms(words_of(part["text"], lower=True)), k)
                slope, offset = known.curve
                scores = sigmoid(slope * np.array([v for v, _ in votes]) + offset)
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(scores), pa.array([e for _, e in votes], pa.list_(pa.int64()))],
                                                 names=["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, evidence array<bigint>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of four fifths of the ids."""
    docs, held_out = table(spark, root, "documents"), in_split("doc_id", 5, 0)
    model = fit_model(docs, table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
