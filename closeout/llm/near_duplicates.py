"""Near-duplicate documents by BagMinHash signatures, banding and exact verification.

A document is the multiset of its five-word shingles, and two documents are near duplicates at
a weighted Jaccard similarity of 0.8 or more. For each shingle and each dyadic slice of its
count ([0, 1), [1, 2), [2, 4), ...) a Poisson process fixed by their hash drops points, each
with a time, a signature position and a height in the slice. A document sees the points below
its own counts, and each signature position keeps the earliest one. Two signatures then agree
at a position with a probability equal to the similarity.

Texts that share five positions of a band meet in a bucket, and a pair at 0.8 misses all 24
bands once in 10,000 times. A bucket first compares its members with one centre, not with each
other. Comparisons count shared shingles of whole texts, and links join documents into classes.
Where a bucket still holds several classes, every text outside its largest class is then compared
with all texts of other classes there, so no similar pair that shares a bucket is left apart.

A text of one to four words has one shingle. Texts without words, null ones too, are copies of
each other. Repeated ids and rows are handled like other copies. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.components import components
from closeout.llm.fingerprints import shingles
from closeout.llm.frames import staged, table
from closeout.llm.tokens import CHUNK_BYTES, Words, chunks, mix, words_of

SIMILARITY = 0.8
BANDS = 24
ROWS = 5
POSITIONS = BANDS * ROWS
TILE = 128
_STEP = np.uint64(0xD1342543DE82EF95)
MARGIN = 0.15
SIGNED = "doc_id bigint, text_key bigint, node bigint, shingles bigint, bands array<bigint>, sketch array<bigint>"


def multisets(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, distinct shingles in each text, and their counts there."""
    texts, keys = shingles(w)
    order = np.lexsort((keys, texts))
    texts, keys = texts[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])
    at = np.flatnonzero(new)
    return texts[at], keys[at], np.diff(np.append(at, len(keys)))


def signatures(texts: np.ndarray, keys: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Per text the time of the earliest visible point at each signature position."""
    weight = np.bincount(texts, weights=counts, minlength=n)
    earliest = np.full((n, POSITIONS), np.inf)
    slices = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1, 1)
    row = np.repeat(np.arange(len(keys)), slices)
    level = np.arange(len(row)) - np.repeat(np.cumsum(slices) - slices, slices)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    seed = mix(keys[row] + mix(level))
    text, count = texts[row], counts[row]
    horizon = (np.log(POSITIONS) + 2) / np.maximum(weight, 1)
    pending = weight > 0
    while pending.any():
        live = np.flatnonzero(pending[text])
        now, state = np.zeros(len(live)), seed[live]
        while len(live):
            state = state + _STEP
            draw = mix(state)
            now = now - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / (POSITIONS * width[live])
            early = now <= horizon[text[live]]
            live, now, state = live[early], now[early], state[early]
            place = mix(state ^ _STEP)
            height = low[live] + ((place >> np.uint64(32)).astype(np.float64) * 2.0 ** -32 * width[live]).astype(np.int64)
            seen = height < count[live]
            spot = text[live[seen]] * POSITIONS + ((place[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(POSITIONS)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), spot, now[seen])
        pending &= np.isinf(earliest).any(axis=1)
        horizon[pending] *= 2
    return earliest


def band_keys(earliest: np.ndarray) -> np.ndarray:
    """One hash for each text and band."""
    points = earliest.view(np.uint64).reshape(-1, BANDS, ROWS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(points), 1))
    for position in range(ROWS):
        key = mix(key * _STEP + points[:, :, position])
    return key.view(np.int64)


def sketches(earliest: np.ndarray) -> np.ndarray:
    """Four bits of each signature position, sixteen positions to a number."""
    words = np.zeros((len(earliest), -(-POSITIONS // 16)), dtype=np.uint64)
    bits = mix(earliest.view(np.uint64)) & np.uint64(15)
    for position in range(POSITIONS):
        words[:, position // 16] |= bits[:, position] << np.uint64(4 * (position % 16))
    return words.view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """Each document's word sequence as one hash, its number of shingles, band keys and sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                w = words_of(part["text"])
                place = (np.arange(len(w.hashes)) - np.repeat(w.first[:-1], w.counts)).astype(np.uint64)
                sums = np.concatenate([[0], np.cumsum(mix(w.hashes + place * _STEP))]).astype(np.uint64)
                node = (sums[w.first[1:]] - sums[w.first[:-1]]).view(np.int64)
                texts, keys, counts = multisets(w)
                earliest = signatures(texts, keys, counts, part.num_rows)
                bands, sketch = band_keys(earliest), pa.array(list(sketches(earliest)), pa.list_(pa.int64()))
                size = np.bincount(texts, weights=counts, minlength=part.num_rows).astype(np.int64)
                bands = pa.array([list(b) if n else [] for b, n in zip(bands, size, strict=True)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), part["text_key"], pa.array(node), pa.array(size), bands, sketch],
                                                 names=["doc_id", "text_key", "node", "shingles", "bands", "sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sign, SIGNED)


def shared_part(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of two columns of texts."""
    (text_a, key_a, count_a), (text_b, key_b, count_b) = multisets(words_of(a)), multisets(words_of(b))
    text, key, count = np.concatenate([text_a, text_b]), np.concatenate([key_a, key_b]), np.concatenate([count_a, count_b])
    order = np.lexsort((key, text))
    text, key, count = text[order], key[order], count[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (key[1:] == key[:-1]))
    common = np.bincount(text[both], weights=np.minimum(count[both], count[both + 1]), minlength=len(a))
    total = np.bincount(text, weights=count, minlength=len(a))
    return common / np.maximum(total - common, 1)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs `a`, `b` of nodes whose whole texts are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text_a", CHUNK_BYTES // 2):
                close = shared_part(part["text_a"], part["text_b"]) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(close))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def first_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's smallest node, the same in most of a group's buckets."""
    centres = staged(members.groupBy("bucket").agg(F.min(F.struct("node", "shingles")).alias("centre")), "near_centres")
    return members.select("bucket", F.struct("node", "shingles").alias("member")).join(centres, "bucket")


def tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Bucket members dealt to tiles in which all pairs of different classes meet.

    The texts outside a bucket's largest class (`rest`) meet all texts of the bucket. Both sides
    are cut into slices of about `TILE` texts, and a tile is one slice of each, so its size does
    not grow with the bucket. Buckets with a single class are left out.
    """
    rooted = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "root"))
    mixed = (classes.groupBy("bucket").agg(largest["root"].alias("largest"), F.sum("n").alias("n"), (F.sum("n") - largest["n"]).alias("others"))
             .where("others > 0 and n > 2"))
    met = rooted.join(mixed, "bucket").withColumns({"rows": F.ceil(F.col("n") / TILE), "columns": F.ceil(F.col("others") / TILE)})

    def own(slices: str) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(slices)), F.col(slices))

    def each(slices: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(slices) - 1))

    every = met.select("bucket", own("rows").alias("row"), each("columns").alias("column"), "node", "root", F.lit(False).alias("rest"))
    rest = met.where("root <> largest").select("bucket", each("rows").alias("row"), own("columns").alias("column"), "node", "root", F.lit(True).alias("rest"))
    return every.union(rest)


def occurrences(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers and keys of all shingles, a repeated one with a key for each time, and each text's number of them."""
    rows, keys, done = [], [], 0
    for batch in pa.table({"text": texts}).to_batches():
        for part in chunks(batch, "text"):
            text, key, count = multisets(words_of(part["text"]))
            time = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            rows.append(np.repeat(text, count) + done)
            keys.append(mix(np.repeat(key, count) + time.astype(np.uint64) * _STEP))
            done += part.num_rows
    row = np.concatenate(rows)
    return row, np.concatenate(keys), np.bincount(row, minlength=done)


def similarities(a: pa.ChunkedArray, b: pa.ChunkedArray, width: int = 4096) -> np.ndarray:
    """Weighted Jaccard similarity of each text of `a` with each text of `b`."""
    (row_a, key_a, size_a), (row_b, key_b, size_b) = occurrences(a), occurrences(b)
    both = np.intersect1d(key_a, key_b)
    common = np.zeros((len(a), len(b)))
    for low in range(0, len(both), width):
        part, sides = both[low:low + width], []
        for row, key, n in ((row_a, key_a, len(a)), (row_b, key_b, len(b))):
            at = np.minimum(np.searchsorted(part, key), len(part) - 1)
            found = part[at] == key
            side = np.zeros((n, len(part)), dtype=np.float32)
            side[row[found], at[found]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common / np.maximum(size_a[:, None] + size_b - common, 1)


def tile_links(met: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """One link `a`, `b` for each two classes of a tile that have similar texts there."""
    def compare(tile: pa.Table) -> pa.Table:
        rest = tile["rest"].to_numpy()
        a, b = tile.filter(pa.array(~rest)), tile.filter(pa.array(rest))
        if not len(a) or not len(b):
            return tile.select(["node", "root"]).slice(0, 0).rename_columns(["a", "b"])
        root_a, root_b = a["root"].to_numpy(), b["root"].to_numpy()
        i, j = np.nonzero((similarities(a["text"], b["text"]) >= similarity) & (root_a[:, None] != root_b))
        first = np.unique(np.stack([root_a[i], root_b[j]]), axis=1, return_index=True)[1]
        return pa.table({"a": a["node"].to_numpy()[i[first]], "b": b["node"].to_numpy()[j[first]]})

    return met.join(texts, "node").groupBy("bucket", "row", "column").applyInArrow(compare, "a bigint, b bigint")


def alike(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches allow the similarity.

    They may agree by `MARGIN` less than the similarity, four standard deviations of their
    agreement, so a similar pair fails here about once in 100,000 times.
    """
    unlike = F.expr(f"""aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (sum, x) ->
        sum + bit_count((x | shiftright(x, 1) | shiftright(x, 2) | shiftright(x, 3)) & 1229782938247303441))""")
    return unlike <= (1 - similarity + MARGIN) * POSITIONS


def sized_pairs(met: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs `a`, `b` of nodes that met and whose sizes allow the similarity."""
    fits = F.least("member.shingles", "centre.shingles") >= similarity * F.greatest("member.shingles", "centre.shingles")
    return (met.where((F.col("member.node") != F.col("centre.node")) & fits)
            .select(F.least("member.node", "centre.node").alias("a"), F.greatest("member.node", "centre.node").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document with `class_id`, the smallest doc_id among its near duplicates.

    `text_key` is a hash of the exact text.
    """
    rows = staged(signed(docs), "near_signed")
    nodes = staged(rows.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("shingles").alias("shingles"),
                                            F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "near_nodes")
    exploded = nodes.select("node", "shingles", F.explode("bands").alias("bucket"))
    shared = staged(exploded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "near_buckets")
    members = staged(exploded.join(shared, "bucket"), "near_members")
    texts = staged(texts_of(docs, nodes.join(members.select("node").distinct(), "node", "left_semi")), "near_texts")

    pairs = sized_pairs(first_pairs(members), similarity)
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    alike_pairs = staged(pairs.where(alike("sketch_a", "sketch_b", similarity)).select("a", "b"), "near_pairs")
    labels = components(staged(verified(alike_pairs, texts, similarity), "near_links"))
    labels = components(staged(tile_links(tiles(members, labels), texts, similarity), "near_links"), labels)
    rooted = nodes.join(labels, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    classes = staged(rooted.join(heads, "root").select("node", "head"), "near_classes")
    return rows.join(classes, "node").select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"),
                                             F.col("head.text_key").alias("class_text_key"))


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One whole text for each of the nodes."""
    firsts = nodes.select("node", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = keyed.join(firsts, keyed.doc_id.eqNullSafe(firsts.id) & (keyed.text_key == firsts.key))
    return found.select("node", "text").dropDuplicates(["node"])


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one of each class left, the one with the smallest id."""
    heads = near_duplicate_classes(docs, similarity).select(F.col("class_id").alias("__id"), F.col("class_text_key").alias("__key")).distinct()
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    kept = keyed.join(heads, keyed.doc_id.eqNullSafe(F.col("__id")) & (keyed["__text_key"] == F.col("__key")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(table(spark, root, "documents")).select("doc_id", "class_id")
