"""Document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once. The hash's top bits choose one of 256 bins
and each bin keeps its smallest hash. A bin without a shingle borrows from a full bin chosen
by a fixed random sequence (optimal densification), so sparse texts stay comparable. Only the
four lowest bits of each bin are stored. Two unrelated bins then agree one time in 16, and
`likeness` corrects for that, so it estimates the Jaccard similarity of the shingle sets.

A text of one to four words has one shingle, made of all its words. Null and empty texts and
white space have no words and share the fingerprint of zeros. Equal texts always have equal
fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout.llm.frames import partitions, table
from closeout.llm.tokens import CHUNK_BYTES, Words, chunks, mix, words_of

SHINGLE = 5
BINS = 256
BITS = 4
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(w: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all shingles; a text with fewer than `size` words has one."""
    at, keys = w.windows(size)
    short = np.flatnonzero((w.counts > 0) & (w.counts < size))
    whole = np.array([hash_all(w.hashes[w.first[i]:w.first[i + 1]]) for i in short], dtype=np.uint64)
    return np.concatenate([w.text_of[at], short]), np.concatenate([keys, whole])


def hash_all(hashes: np.ndarray) -> int:
    """One hash of a short sequence of hashes."""
    value = np.zeros(1, dtype=np.uint64)
    for h in hashes:
        value = mix(value * np.uint64(3) + h)
    return int(value[0])


def bin_minima(w: Words) -> np.ndarray:
    """Per text the smallest shingle hash of each bin, with the empty bins filled from full ones."""
    texts, keys = shingles(w)
    minima = np.full(len(w.lo) * BINS, _EMPTY)
    np.minimum.at(minima, texts * BINS + (keys >> np.uint64(56)).astype(np.int64), keys & np.uint64((1 << 56) - 1))
    minima = minima.reshape(-1, BINS)
    full = minima != _EMPTY
    row, column = np.nonzero(~full & (w.counts > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(column + BINS * attempt) % np.uint64(BINS)).astype(np.int64)
        found = full[row, source]
        minima[row[found], column[found]] = minima[row[found], source[found]]
        row, column = row[~found], column[~found]
    return minima


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of packed bytes for each text: two bins to a byte."""
    words = words_of(texts)
    low = (bin_minima(words) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    low[words.counts == 0] = 0
    return low[:, ::2] << BITS | low[:, 1::2]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed fingerprints, row by row, within 0 and 1."""
    same = ((a ^ b) >> BITS == 0).sum(axis=1) + ((a ^ b) & (1 << BITS) - 1 == 0).sum(axis=1)
    chance = 2.0 ** -BITS
    return np.clip((same / BINS - chance) / (1 - chance), 0.0, 1.0)


def with_fingerprint(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """The documents with the hexadecimal fingerprint of `text`; a column of that name is replaced."""
    source = docs.select([F.col(f"`{c}`") for c in docs.columns if c != column])

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                packed = [row.tobytes().hex() for row in fingerprints(part["text"])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(packed, pa.string())],
                                                 names=[*part.schema.names, column])

    return source.mapInArrow(attach, T.StructType([*source.schema.fields, T.StructField(column, T.StringType())]))


def beside_next(docs: DataFrame, slices: int) -> DataFrame:
    """Documents in runs of ascending id, each run ended by the first document of the next one.

    The ids are cut into about `slices` ranges. The first document of a range is also sent, with
    `ahead` true, to the end of the range before it, and the very first one to the end of the last.
    So each document's successor follows it within its own range, and no task sees all rows.
    Documents without an id come last, and equal ids are ordered by text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    docs = docs.select("doc_id", "text", key.alias("place"))
    rough = docs.select(F.col("place").cast("double").alias("p")).approxQuantile(
        "p", [i / slices for i in range(slices)], 0.2 / slices)
    cuts = [r.first for r in docs.groupBy(_range_of(sorted(set(rough))).alias("r"))
            .agg(F.min("place").alias("first")).collect()]
    cuts.sort()
    own = _range_of(cuts)
    copies = F.when(F.col("place").isin(cuts),
                    F.array(F.struct(own.alias("run"), F.lit(False).alias("ahead")),
                            F.struct(((own + len(cuts) - 1) % max(1, len(cuts))).alias("run"), F.lit(True).alias("ahead")))
                    ).otherwise(F.array(F.struct(own.alias("run"), F.lit(False).alias("ahead"))))
    return (docs.withColumn("copy", F.explode(copies)).select("copy.run", "copy.ahead", "place", "doc_id", "text")
            .repartition(partitions(docs.sparkSession), "run").sortWithinPartitions("run", "ahead", "place", "text"))


def _range_of(cuts: list) -> F.Column:
    """Number of the last cut that is not above `place`."""
    bounds = F.array(*(F.lit(c) for c in cuts)) if cuts else F.array().cast("array<bigint>")
    return F.greatest(F.size(F.filter(bounds, lambda c: c <= F.col("place"))) - 1, F.lit(0))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise a text after an edit, and tell it from the next document.

    The edited text has the last quarter of a document's characters replaced by as many from the
    start of the next document.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(rows: dict) -> pa.RecordBatch:
        texts, runs, ahead = rows["text"], np.array(rows["run"]), np.array(rows["ahead"])
        chosen = np.flatnonzero(~ahead[:-1] & (runs[:-1] == runs[1:]))
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][:len(texts[i]) // 4] for i in chosen]
        plain, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([rows["doc_id"][i] for i in chosen], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in chosen], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([plain[i].tobytes().hex() for i in chosen], pa.string()),
            "edited_fingerprint": pa.array([row.tobytes().hex() for row in changed], pa.string()),
            "near_edited": likeness(plain[chosen], changed), "near_next": likeness(plain[chosen], plain[chosen + 1]),
        })

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES // 2):
                rows = part.to_pydict()
                rows["text"] = [t or "" for t in rows["text"]]
                rows = {c: held.get(c, []) + v for c, v in rows.items()}
                yield compare(rows)
                held = {c: v[-1:] for c, v in rows.items()}

    return (beside_next(docs, 4 * partitions(docs.sparkSession)).select("run", "ahead", "doc_id", "text")
            .mapInArrow(pairs, schema))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return edited_likeness(table(spark, root, "documents"))
