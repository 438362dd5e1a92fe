"""Importance weights equal the two models' ratio worked out one by one, and exactly k documents are kept."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from closeout.llm.importance import BUCKETS, buckets_of, importance, resample
from closeout.llm.tokens import words_of

SCHEMA = "doc_id bigint, text string, draw string, row string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)


def test_weight_is_the_summed_log_ratio(spark):
    rows = [(1, "oak elm oak"), (2, "rust iron"), (3, None), (4, "Oak elm fern " * 20)]
    docs, target = frame(spark, rows), frame(spark, rows[:1])

    def grams(text):
        return buckets_of(words_of(pa.array([text]), lower=True))[1].tolist()

    def model(texts):
        n = np.ones(BUCKETS)
        for text in texts:
            for bucket in grams(text):
                n[bucket] += 1
        return n / n.sum()

    good, raw = model([rows[0][1]]), model([t for _, t in rows])
    got = {r.doc_id: r.log_weight for r in importance(docs, target).collect()}
    assert got == pytest.approx({i: sum(np.log(good[b] / raw[b]) for b in grams(t)) for i, t in rows})


@pytest.mark.parametrize("share, kept", [(0.25, 25), (0.0, 0), (1.0, 100), (0.5, 50)])
def test_ties_do_not_change_how_many_are_kept(spark, share, kept):
    docs = frame(spark, [(i % 2, ("same words", "other words")[i % 2]) for i in range(100)])
    rows = resample(docs, docs, share).collect()
    assert len(rows) == 100 and sum(r.kept for r in rows) == kept


def test_the_largest_draws_are_kept(spark):
    docs = frame(spark, [(i, f"w{i} w{i % 7} w{i % 3}") for i in range(500)])
    rows = sorted(resample(docs, docs.where("doc_id % 7 = 1"), 0.2).collect(), key=lambda r: -r.draw)
    assert [r.kept for r in rows] == [True] * 100 + [False] * 400
