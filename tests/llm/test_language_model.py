"""The language model's scores depend on more than the word before."""

from __future__ import annotations

import tempfile
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from closeout.llm.language_model import add_counts, count_grams, discounts, merge_bucket, pack, score_blocks, score_documents, unpack


def test_two_words_of_context_count(spark):
    # invented texts: "near" is followed by "oak" and "elm" equally often, but by "oak" only after "paths"
    texts = ["paths near oak"] * 4 + ["roads near elm"] * 4 + ["paths near oak", "paths near elm"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    score = {row.doc_id: row.score for row in score_documents(docs, F.col("doc_id") >= 8).collect()}
    assert score[8] > score[9] + 0.1


def test_only_contexts_of_held_out_texts_are_summed(spark):
    # invented texts: the held-out one shares the word "near" with the others, and the start
    texts = [(0, 0, "paths near oak", False), (0, 1, "roads by elm", False), (1, 2, "near", True)]
    blocks = spark.createDataFrame(texts, "block int, doc_id bigint, text string, held_out boolean")
    answers = add_counts(count_grams(blocks, 2, 4)).where("kind = 'answer'").select("block", "level", "bucket", "counts")
    scored = score_blocks(blocks, answers, [discounts([0] * 6)] * 2, 6, 8, 0.5)
    assert sum(len(row.contexts) for row in scored.where("kind = 'context'").collect()) == 2


def test_a_large_bucket_is_merged_in_little_memory():
    # two of 20 blocks share each key, and one of these two has it in a held-out text only
    keys = np.arange(1, 1_000_001, dtype=np.uint64) << np.uint64(40)
    rows = [{"block": b, "level": 1, "bucket": 0, "keys": pack(np.diff(keys[b % 10::10], prepend=np.uint64(0))),
             "counts": pack(np.full(100_000, 6 if b < 10 else 1, dtype=np.uint32))} for b in range(20)]
    bucket = pa.Table.from_pylist(rows)
    tracemalloc.start()
    merged = merge_bucket(bucket).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * 2_000_000
    assert all((unpack(row["counts"], np.uint64) == (2 if row["block"] < 10 else 12)).all() for row in merged[:-1])
    assert (np.cumsum(unpack(merged[-1]["keys"], np.uint64), dtype=np.uint64) == keys).all()
    assert merged[-1]["of_counts"] == [0, 0, 1_000_000, 0, 0, 0, 1_000_000, 3_000_000]


def test_texts_are_dropped_from_the_warehouse(spark):
    # invented texts
    docs = spark.createDataFrame([(1, "paths near oak"), (2, None)], "doc_id bigint, text string")
    before = spark.catalog.listTables()
    assert score_documents(docs, F.col("doc_id") == 2).count() == 2
    assert spark.catalog.listTables() == before


def test_steps_leave_no_shuffle_files(spark):
    def files() -> set[Path]:
        return set(Path(spark.conf.get("spark.local.dir", tempfile.gettempdir())).glob("blockmgr-*/*/shuffle_*"))

    before = files()
    usual = spark.range(100).repartition(3)
    usual.collect()
    assert files() - before, "an ordinary query's files are found"
    before = files()
    # invented texts
    docs = spark.createDataFrame([(1, "paths near oak"), (2, "paths near elm")], "doc_id bigint, text string")
    scored = score_documents(docs, F.col("doc_id") == 2)
    end = time.monotonic() + 20
    while files() - before and time.monotonic() < end:  # they are removed in the background
        time.sleep(0.1)
    assert not files() - before
    assert scored.sparkSession is spark
