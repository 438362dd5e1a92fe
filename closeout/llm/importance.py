"""Select training text like a target by importance resampling.

Words and word pairs are hashed into buckets. Two bag-of-n-grams models, one of target documents
and one of all documents, give each text the logarithm of how much likelier the target model makes
it: the sum over its n-grams. Adding Gumbel noise and keeping the k
largest sums draws k documents without replacement, in proportion to their importance weights.

The noise is a hash of document and seed, so reruns agree. Texts without words, null and empty ones,
have a weight of one, as both models give them the same chance. Exactly k documents are kept:
repeated rows share their noise, and the first of them are taken. No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.frames import staged, table
from closeout.llm.tokens import Words, chunks, mix, words_of

BUCKETS = 10_000
MAX_TARGET = 20_000


def buckets_of(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hash buckets of all words and word pairs."""
    at, pairs = w.windows(2)
    keys = np.concatenate([mix(w.hashes), pairs]) % np.uint64(BUCKETS)
    return np.concatenate([w.text_of, w.text_of[at]]), keys.astype(np.int64)


def bucket_shares(docs: DataFrame) -> np.ndarray:
    """The share of the n-grams of all texts in each bucket, with one added to every count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                total += np.bincount(buckets_of(words_of(part["text"], lower=True))[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = np.ones(BUCKETS)
    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["bucket"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=float)
    return counts / counts.sum()


def importance(docs: DataFrame, target: DataFrame, seed: int = 5) -> DataFrame:
    """Each document's log importance weight and its noisy sum `draw`."""
    ratio = np.log(bucket_shares(target)) - np.log(bucket_shares(docs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                text, bucket = buckets_of(words_of(part["text"], lower=True))
                weight = np.bincount(text, weights=ratio[bucket], minlength=part.num_rows).astype(float)
                noise = ((mix(part["key"].to_numpy().view(np.uint64)) >> np.uint64(11)) + 0.5) * 2.0 ** -53
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(weight), pa.array(weight - np.log(-np.log(noise)))],
                                                 names=["doc_id", "log_weight", "draw"])

    return docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")).mapInArrow(
        weigh, "doc_id bigint, log_weight double, draw double")


def largest(rows: DataFrame, value: Column, n: int) -> tuple[float, int]:
    """The n-th largest value, and how many rows lie above it.

    Rows are counted in a thousand ranges of values, then in a thousand parts of the range that holds
    the n-th, until that range has one value. The counts alone reach the driver.
    """
    rows, above = rows.select(value.alias("value")), 0
    low, high = rows.agg(F.min("value"), F.max("value")).first()
    while low < high:
        inside = rows.where(F.col("value").between(low, high))
        ranges = inside.groupBy(F.floor((F.col("value") - low) / (high - low) * 1000).alias("range")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for part in sorted(ranges.collect(), key=lambda r: -r["range"]):
            low, high = part["low"], part["high"]
            if above + part["n"] >= n:
                break
            above += part["n"]
    return low, above


def resample(docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
    """All documents with `kept`, true for the `share` of them with the largest noisy weights."""
    drawn = staged(importance(docs, target).withColumn("row", F.monotonically_increasing_id()), "importance")
    k = round(share * drawn.count())
    if k <= 0:
        return drawn.withColumn("kept", F.lit(False)).drop("row")
    cut, above = largest(drawn, F.col("draw"), k)
    last, _ = largest(drawn.where(F.col("draw") == cut), -F.col("row"), k - above)
    return drawn.withColumn("kept", (F.col("draw") > cut) | (F.col("draw") == cut) & (F.col("row") <= -last)).drop("row")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, keeping as large a share as the labels call good.

    The target model learns from a random sample of at most MAX_TARGET good documents.
    """
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    share = labels.agg(F.avg("quality")).first()[0]
    chosen = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(MAX_TARGET)
    good = docs.join(F.broadcast(chosen), "doc_id", "left_semi")  # at most MAX_TARGET ids
    return resample(docs, good, 1.0 if share is None else share)
