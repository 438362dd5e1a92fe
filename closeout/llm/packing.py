"""Pack documents into as few fixed-length training sequences as possible.

A document becomes its token ids and one end id. Only documents longer than a sequence are cut.
The pieces are dealt to groups of about a thousand sequences and each group is packed best-fit
decreasing. A lower bound from dual-feasible functions then certifies groups that cannot do
with fewer sequences. The other groups give up their unfilled sequences; these pieces are dealt
anew and packed again, for as long as that saves sequences.

Null and empty texts are packed as the end id alone. Repeated rows and repeated ids are packed
like any others, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.frames import staged, table
from closeout.llm.tokens import CHUNK_BYTES, chunks, span_hashes, text_bytes, words_of

LENGTH = 4096
END_ID = 1
SEQUENCES_PER_GROUP = 1024
CACHED_WORDS = 400_000
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = f"{PIECES}, sequence_id bigint, offset bigint, filled int, certified boolean"


class WordTokenizer:
    """Token ids of texts, found once for each distinct word.

    The tokenizer drops white space and never joins characters across it, nor letters with
    punctuation, so a text's ids are those of its words and of the commas and stops after them. At most `cached` words are remembered from one batch to the next.
    """

    def __init__(self, path: str, cached: int = CACHED_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.cached = cached
        self.known: dict[int, array] = {}
        self.comma, self.stop = (self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ",.")

    def ids(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text closed by `end_id`, and each text's bounds there."""
        data, _ = text_bytes(texts)
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are the only text whose case matters
            raw = raw.lower()
        words = words_of(texts, lower=b"<|" not in raw)
        marks = words.data[words.ends - 1]
        tail = np.where((marks == 44) | (marks == 46), marks, 0)
        tail[(words.ends - words.starts < 2) | ~_LETTER[words.data[words.ends - 2]]] = 0
        ends = words.ends - (tail > 0)
        distinct, where, number = np.unique(span_hashes(words.data, words.starts, ends), return_index=True,
                                            return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        begin, end = words.starts[where].tolist(), ends[where].tolist()
        coded = self.tokenizer.encode_batch_fast([raw[begin[i]:end[i]].decode() for i in new], add_special_tokens=False)
        found = {keys[i]: code.ids for i, code in zip(new, coded, strict=True)}
        parts = [self.known[k] if k in self.known else found[k] for k in keys]
        self.known.update((k, array("I", ids)) for k, ids in islice(found.items(), max(0, self.cached - len(self.known))))

        parts += [[], self.comma, self.stop, [end_id]]
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        flat = np.fromiter(chain.from_iterable(parts), dtype=np.uint32, count=int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        order = np.empty(2 * len(number), dtype=np.int64)
        order[::2] = number
        order[1::2] = len(keys) + (tail == 44) + 2 * (tail == 46)
        order = np.insert(order, 2 * words.first[1:], len(parts) - 1)  # each text's end id follows its words
        lengths = sizes[order]
        until = np.cumsum(lengths)
        bounds = np.concatenate([[0], until[2 * words.first[1:] + np.arange(len(words.lo))]])
        at = np.repeat((begins[order] - until + lengths).astype(np.int32), lengths)
        at += np.arange(len(at), dtype=np.int32)
        return flat[at], bounds


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks know the common words."""
    return WordTokenizer(path)


def pieces_of(docs: DataFrame, tokenizer: str, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The documents' pieces of at most `length` ids, each with a checksum of its ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer)
        for batch in batches:
            for part in chunks(batch, "text", chunk_bytes):
                ids, bounds = coder.ids(part["text"])
                sizes = np.diff(bounds)
                n = -(-sizes // length)
                row = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * length
                size = np.minimum(length, sizes[row] - start)
                begin = bounds[row] + start
                little = ids.astype("<u4", copy=False)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"].cast(pa.int64()).take(pa.array(row)), "piece": piece.astype(np.int32),
                    "start": start, "length": size,
                    "ids_crc32": pa.array([zlib.crc32(little[b:b + s]) for b, s in zip(begin, size, strict=True)], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset by best-fit decreasing, and each sequence's filled length.

    `free` has a bit for every amount of room that some open sequence has, so the tightest fit is
    the lowest bit at or above the piece's length.
    """
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, used = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, target = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = target, used[target]
        used[target] += size
        left = room - size
        if left:
            rooms[left].append(target)
            free |= 1 << left
    return sequence, offset, np.array(used, dtype=np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs: the best of a family of dual-feasible functions.

    For each threshold t up to half the capacity, pieces above capacity - t count as a full
    sequence, pieces below t as nothing and the others as their length. No full sequence then
    weighs more than its capacity, so the rounded-up total is a bound.
    """
    if not len(lengths):
        return 0
    of_length = np.bincount(lengths, minlength=capacity + 1)
    weight = np.concatenate([[0], np.cumsum(of_length * np.arange(capacity + 1))])
    many = np.concatenate([[0], np.cumsum(of_length)])
    t = np.arange(0, capacity // 2 + 1)
    big = many[-1] - many[capacity - t + 1]
    middle = weight[capacity - t + 1] - weight[t]
    return int((big + -(-middle // capacity)).max())


def pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pieces dealt to groups by hash and each group packed; `certified` groups are optimal."""
    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, used = best_fit(lengths, capacity)
        optimal = len(used) == lower_bound(lengths, capacity)
        first = (turn << 48) + (int(group["group"][0].as_py()) << 24)
        return group.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + first)).append_column(
            "offset", pa.array(offset)).append_column("filled", pa.array(used[sequence].astype(np.int32))).append_column(
            "certified", pa.array(np.full(len(lengths), optimal)))

    key = F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "length", "ids_crc32"), F.lit(groups)).cast("int")
    return pieces.withColumn("group", key).groupBy("group").applyInArrow(pack, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, per_group: int = SEQUENCES_PER_GROUP,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Tasks tokenize `chunk_bytes` of text at a time; less takes less memory and a little more time.
    """
    columns = [c.split()[0] for c in PIECES.split(", ")]
    left = staged(pieces_of(docs, tokenizer, length, chunk_bytes), "pack_pieces")
    done, before = None, None
    for turn in count():
        total = left.agg(F.sum("length")).first()[0] or 0
        groups = max(1, round(total / length / per_group))
        packed = staged(pack_groups(left, groups, turn, length), "pack_sequences")
        sequences = packed.agg(F.count_if(F.col("offset") == 0)).first()[0]
        if before is not None and sequences >= before.count:
            return done.unionByName(before.packed)
        final = F.col("certified") | (F.col("filled") == length)
        done = packed.where(final) if done is None else done.unionByName(packed.where(final))
        open_ = packed.where(~final)
        unfilled = open_.agg(F.count_if(F.col("offset") == 0)).first()[0]
        if groups == 1 or not unfilled:
            return done.unionByName(open_)
        before = Open(open_, unfilled)
        left = open_.select(columns)


class Open:
    """Unfilled sequences of uncertified groups and their number."""

    def __init__(self, packed: DataFrame, count: int) -> None:
        self.packed, self.count = packed, count


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 ids of the word tokenizer in the folder TOKENIZER_DIR."""
    packed = pack_documents(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
