"""Katz backoff language model: counted, normalised and evaluated over packed n-gram tables.

Documents that lie together form a block. Blocks are stored once, in a bucketed table that every step
reads without a shuffle. Order by order, each block sends its distinct n-grams, as sorted hashes (64 bits
for words, 56 for longer ones) with their counts in training documents, to buckets by hash range. Buckets
add the counts up, keep them as the model's table (partitioned by order) and answer each block with what
the other blocks have of its n-grams. No n-gram, however common, makes a bucket large.

Counts up to five are discounted by Good-Turing, larger ones by half a count. What the discounts take from a context's
continuations goes to all other words, in proportion to the next shorter context. The backoff
weight (1 - seen mass) / (1 - shorter-context mass of the seen words) makes each distribution add
up to one. To sum each seen n-gram once, its bucket names one block as its owner. Only held-out texts
have unseen n-grams, so weights are summed for the contexts that stand in one of these texts. Blocks send sums
of discounted counts, which take few different values and so little disk; the text that needs a weight knows
the counts to divide them by.

A text is its words, with A-Z in lower case, and an end token. All words without a count are one
unknown word, which has the mass that Good-Turing gives to unseen words. Null and empty texts
are an end token. Repeated documents count each time. Without training text, the unknown word
has probability one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.frames import in_split, partitions, staged, table
from closeout.llm.tokens import chunks, mix, text_bytes, words_of
from closeout.session import freeing_session

ORDER = 3
DISCOUNTED = 5
BLOCK_BYTES = 3_000_000
CHUNK_BYTES = 500_000
MERGED_AT_ONCE = 250_000
_START, _END = mix(np.array([0x5354, 0x454E], dtype=np.uint64))
_NEXT = np.uint64(0xD1342543DE82EF95)
GRAMS = "block int, level int, bucket int, keys binary, counts binary"
TOTALS = "kind string, block int, level int, bucket int, keys binary, counts binary, of_counts array<bigint>"
SCORED = ("kind string, row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
          "score double, contexts array<bigint>, high array<double>, low array<double>")


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers byte plane by byte plane, compressed, after the planes' size."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def key_bits(level: int) -> int:
    return 56 if level else 64


class Grams:
    """The n-grams of a block's texts. Order k's gram that ends at token i is levels[k - 1][i].

    Every text is a start mark, its words and an end mark; `place` is a token's position there.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int) -> None:
        parts, sizes = [], []
        for batch in pa.table({"text": texts}).to_batches():
            for part in chunks(batch, "text", CHUNK_BYTES):
                w = words_of(part["text"], lower=True)
                at = np.repeat(w.first, np.append(1, np.full(len(w.first) - 1, 2)))[:-1]
                marks = np.tile(np.array([_START, _END]), len(w.lo))
                parts.append(np.insert(w.hashes, at, marks))
                sizes.append(w.counts + 2)
        tokens = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        self.sizes = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.levels = [tokens]
        for _ in range(1, order):
            longer = np.zeros_like(tokens)
            longer[1:] = mix(self.levels[-1][:-1] * _NEXT + tokens[1:])
            self.levels.append(longer)

    def distinct(self, level: int, train: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The sorted distinct grams of an order, the tokens that end one, each one's position in the first, and
        twice each gram's count in training texts, plus one if a held-out text has it."""
        at = np.flatnonzero(self.place >= level)
        keys, number = np.unique(self.levels[level][at] >> np.uint64(64 - key_bits(level)), return_inverse=True)
        own = 2 * np.bincount(number, weights=train[at], minlength=len(keys)).astype(np.uint32)
        own[number[~train[at]]] |= 1
        return keys, at, number, own


def store_blocks(docs: DataFrame, held_out: F.Column, buckets: int) -> str:
    """A new table of the documents in blocks of about BLOCK_BYTES of text, bucketed by block; returns its name."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 12, 0
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            block = (first + (size + bounds[:-1]) // BLOCK_BYTES) % (1 << 31)
            size += int(bounds[-1])
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), *batch.columns], names=["block", *batch.schema.names])

    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema)
    name = f"lm_texts_{uuid.uuid4().hex}"
    (texts.mapInArrow(number, f"block int, {fields}").write.bucketBy(buckets, "block")
     .option("compression", "zstd").saveAsTable(name, format="parquet"))
    return name


def count_grams(blocks: DataFrame, order: int, buckets: int, shortest: int = 1) -> DataFrame:
    """Each block's distinct n-grams of the orders from `shortest` to `order`, cut by bucket, with their counts as `Grams.distinct` gives them."""
    def count(block: pa.Table) -> pa.Table:
        grams, rows = Grams(block["text"], order), []
        train = ~block["held_out"].to_numpy(zero_copy_only=False)[grams.text]
        for level in range(shortest - 1, order):
            keys, _, _, own = grams.distinct(level, train)
            edges = np.array([(b << key_bits(level)) // buckets for b in range(1, buckets)], dtype=np.uint64)
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            for bucket, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if b > a:
                    rows.append({"block": block["block"][0].as_py(), "level": level, "bucket": bucket,
                                 "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": pack(own[a:b])})
        return pa.Table.from_pylist(rows, schema=pa.schema([("block", pa.int32()), ("level", pa.int32()), ("bucket", pa.int32()),
                                                            ("keys", pa.binary()), ("counts", pa.binary())]))

    return blocks.groupBy("block").applyInArrow(count, GRAMS)


def merge_counts(keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, their total counts, and for each given key what other blocks have of it: four times
    their count, plus two if held-out texts have it only there, plus one if this block counts it but another one owns it."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    held_out = np.zeros(len(distinct), dtype=bool)
    held_out[inverse[own & 1 == 1]] = True
    counts = (own >> 1).astype(np.int64)
    total = np.bincount(inverse, weights=counts, minlength=len(distinct)).astype(np.int64)
    counted = np.flatnonzero(counts)
    lent = counts > 0
    lent[counted[np.unique(inverse[counted], return_index=True)[1]]] = False
    return distinct, total, (4 * (total[inverse] - counts) + 2 * (held_out[inverse] & (own & 1 == 0)) + lent).astype(np.uint64)


def merge_bucket(bucket: pa.Table) -> pa.Table:
    """A bucket's part of the model's table and its answers to the blocks, from a few hash ranges one after the other to save memory."""
    keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in bucket["keys"]]
    own = [unpack(c.as_py(), np.uint32) for c in bucket["counts"]]
    level, number = bucket["level"][0].as_py(), bucket["bucket"][0].as_py()
    low, high = min(int(k[0]) for k in keys), max(int(k[-1]) for k in keys) + 1
    parts = 1 + sum(len(k) for k in keys) // MERGED_AT_ONCE
    edges = np.array([low + (high - low) * i // parts for i in range(1, parts)], dtype=np.uint64)
    cuts = np.array([[0, *np.searchsorted(k, edges), len(k)] for k in keys])
    answers, seen_keys, seen_totals = [np.zeros(len(k), dtype=np.uint64) for k in keys], [], []
    for a, b in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        spans = [slice(x, y) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
        distinct, total, others = merge_counts(np.concatenate([k[s] for k, s in zip(keys, spans, strict=True)]),
                                               np.concatenate([c[s] for c, s in zip(own, spans, strict=True)]))
        for answer, s, part in zip(answers, spans, np.split(others, np.cumsum(b - a)[:-1]), strict=True):
            answer[s] = part
        seen_keys.append(distinct[total > 0])
        seen_totals.append(total[total > 0])
    rows = [{"kind": "answer", "block": b.as_py(), "level": level, "bucket": number, "counts": pack(a)}
            for b, a in zip(bucket["block"], answers, strict=True)]
    seen, total = np.concatenate(seen_keys), np.concatenate(seen_totals)
    real = total[seen != _START] if level == 0 else total
    of = np.bincount(np.minimum(real, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    rows.append({"kind": "count", "level": level, "bucket": number, "keys": pack(np.diff(seen, prepend=np.uint64(0))),
                 "counts": pack(total.astype(np.uint64)), "of_counts": [*of.tolist(), len(real), int(real.sum())]})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("kind", pa.string()), ("block", pa.int32()), ("level", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()),
        ("counts", pa.binary()), ("of_counts", pa.list_(pa.int64()))]))


def add_counts(grams: DataFrame) -> DataFrame:
    """The model's count table, and for each block what other blocks have of its grams, as `merge_counts` gives it."""
    return staged(grams.groupBy("level", "bucket").applyInArrow(merge_bucket, TOTALS), "lm_counts", "kind", "level")


def discounts(of_counts: list[int]) -> np.ndarray:
    """What share of a count r = 0 to 5 stays with its n-gram, by Katz's form of Good-Turing.

    Where the counts of counts are too few or uneven for a share between 0 and 1, half a count is
    taken off instead.
    """
    shares = np.ones(DISCOUNTED + 1)
    n = [0, *of_counts[:DISCOUNTED + 1]]
    cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut != 1 else 0.0
        shares[r] = share if 0 < share < 1 else (r - 0.5) / r
    return shares


def kept_counts(total: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The discounted counts; above five, half a count goes, so that every context leaves some mass."""
    return np.where(total > DISCOUNTED, total - 0.5, shares[np.minimum(total, DISCOUNTED)] * total)


def score_blocks(blocks: DataFrame, totals: DataFrame, shares: list[np.ndarray], words: int, tokens: int, lost: float) -> DataFrame:
    """Per document its score without backoff weights and the contexts it needs them for; per block its contexts' masses.

    `high` and `low` are for a block the discounted counts of each context's seen words, after the context and after the
    next shorter one; for a document they are the counts of these two contexts.
    """
    order = len(shares)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(block["text"], order)
        train = ~block["held_out"].to_numpy(zero_copy_only=False)[grams.text]
        found = sorted(zip(answers["level"].to_pylist(), answers["bucket"].to_pylist(), answers["counts"].to_pylist(), strict=True))
        counts, chance, discounted, context_rows = [], [], [], []
        needed = np.zeros(len(grams.text), dtype=bool)
        for level in range(order):
            _, at, number, own = grams.distinct(level, train)
            answer = np.concatenate([unpack(c, np.uint64) for lv, _, c in found if lv == level] or [np.zeros(0, np.uint64)]).astype(np.int64)
            total = np.zeros(len(grams.text), dtype=np.int64)
            total[at] = ((answer >> 2) + (own >> 1))[number]
            kept = kept_counts(total, shares[level])
            if level == 0:
                p = np.where(total > 0, kept / max(1, tokens), lost)
            else:
                p = np.zeros(len(total))
                p[1:] = kept[1:] / np.maximum(counts[-1][:-1], 1)
                mine = np.unique(number, return_index=True)[1]
                mine = at[mine[(own > 1) & (answer & 1 == 0)]]
                mine = mine[needed[mine - 1]]
                context, where = np.unique(grams.levels[level - 1][mine - 1], return_inverse=True)
                context_rows.append((context, np.bincount(where, kept[mine], len(context)), np.bincount(where, discounted[-1][mine], len(context))))
            needed = np.zeros(len(total), dtype=bool)
            needed[at] = ((answer & 2 > 0) | (own & 1 == 1))[number]
            counts.append(total)
            chance.append(p)
            discounted.append(kept)
        best, needs = chance[0].copy(), []
        for level in range(1, order):
            known = counts[level] > 0
            before = np.zeros(len(best), dtype=np.int64)
            before[1:] = counts[level - 1][:-1]
            gap = np.flatnonzero(~known & (before > 0) & (grams.place >= level))
            shorter = counts[level - 2][gap - 1] if level > 1 else np.full(len(gap), tokens)
            needs = [tuple(x[~known[need[2]]] for x in need) for need in needs]  # a longer seen gram replaces them
            needs.append((grams.text[gap], grams.levels[level - 1][gap - 1], gap, before[gap], shorter))
            best[known] = chance[level][known]
        real = grams.place > 0
        n = len(grams.sizes)
        c = counts[0][real]
        text = grams.text[real]
        sums = {"n_tokens": grams.sizes - 1, "n_known": np.bincount(text, c > 0, n).astype(np.int64),
                "base_score": np.bincount(text, np.log10((c + 1) / (tokens + words + 1)), n),
                "score": np.bincount(text, np.log10(best[real]), n)}
        need_text, need, _, of_high, of_low = ([np.concatenate(x) for x in zip(*needs, strict=True)] if needs
                                               else np.zeros((5, 0), dtype=np.int64))
        by_text = np.argsort(need_text, kind="stable")
        cuts = np.searchsorted(need_text[by_text], np.arange(n + 1)).astype(np.int32)
        number = block["block"][0].as_py() if n else 0
        docs = pa.table({"kind": pa.array(["document"] * n, pa.string()), "row": (number << 40) + np.arange(n),
                         "doc_id": block["doc_id"].cast(pa.int64()), "held_out": block["held_out"], **sums,
                         "contexts": pa.ListArray.from_arrays(cuts, need.view(np.int64)[by_text]),
                         "high": pa.ListArray.from_arrays(cuts, of_high[by_text].astype(np.float64)),
                         "low": pa.ListArray.from_arrays(cuts, of_low[by_text].astype(np.float64))})
        masses = [{"kind": "context", "contexts": k.view(np.int64), "high": h, "low": lo} for k, h, lo in context_rows]
        return pa.concat_tables([docs, pa.Table.from_pylist(masses, schema=docs.schema)])

    return staged(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORED), "lm_scores", "kind", compression="zstd")


def count_and_score(blocks: DataFrame, order: int, n: int) -> tuple[DataFrame, int]:
    """The stored rows of `score_blocks` under a model of the blocks' training texts, and the number of its tokens."""
    tables = reduce(DataFrame.union, [add_counts(count_grams(blocks, k, n, shortest=k)) for k in range(1, order + 1)])
    of = {r.level: r for r in tables.where("kind = 'count'").groupBy("level").agg(
        *(F.sum(F.col("of_counts")[i]).alias(f"n{i}") for i in range(DISCOUNTED + 3))).collect()}
    of_counts = [[(of[level][f"n{i}"] or 0) if level in of else 0 for i in range(DISCOUNTED + 3)] for level in range(order)]
    shares = [discounts(c) for c in of_counts]
    words, tokens = of_counts[0][-2:]
    lost = (sum(r * n * (1 - shares[0][r]) for r, n in enumerate(of_counts[0][:DISCOUNTED], 1))
            + 0.5 * (words - sum(of_counts[0][:DISCOUNTED]))) / tokens if tokens else 1.0
    answers = tables.where("kind = 'answer'").select("block", "level", "bucket", "counts")
    return score_blocks(blocks, answers, shares, words, tokens, lost), tokens


def score_documents(docs: DataFrame, held_out: F.Column, order: int = ORDER) -> DataFrame:
    """Score all documents by a model of those that are not held out.

    The texts lie in a table of the session's warehouse until they are scored.
    """
    spark, n = docs.sparkSession, partitions(docs.sparkSession)
    texts = store_blocks(docs, held_out, n)
    try:
        scored, tokens = count_and_score(freeing_session(spark).table(texts), order, n)
    finally:
        spark.sql(f"DROP TABLE {texts}")

    each = F.explode(F.arrays_zip("contexts", "high", "low")).alias("m")
    masses = staged(scored.where("kind = 'context'").select(each).groupBy(F.col("m.contexts").alias("context"))
                    .agg(F.sum("m.high").alias("high"), F.sum("m.low").alias("low")), "lm_backoff")
    texts = scored.where("kind = 'document'")
    left = [F.greatest(1 - F.col(mass) / F.col(f"m.{mass}"), F.lit(1e-12)) for mass in ("high", "low")]
    backed = (texts.select("row", each).join(masses, F.col("m.contexts") == F.col("context"))
              .groupBy("row").agg(F.sum(F.log10(left[0] / left[1])).alias("backoff")))
    result = texts.join(backed, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
    return staged(result, "lm_results", reader=spark)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of the ids."""
    return score_documents(table(spark, root, "documents"), in_split("doc_id", 7, 2))
