"""The search returns what scoring every query with every document returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from closeout.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id string, score string"
ITEMS = "item_id bigint, text string, doc_id string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def invented(seed, n_docs, n_items):
    rng = random.Random(seed)
    words = ["the", "of"] * 60 + [f"t{i}" for i in range(400)] + ["Éa", "éa", "İ", "日本", "K", "a_b"]
    docs = [(i, rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(n_docs)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 15)))) for i in range(n_items)]
    docs += [(i + n_docs, docs[i][1]) for i in range(15)] + [(None, docs[3][1]), (5, docs[5][1]), (9000, None), (9001, ""), (9002, "t1 " * 50_000)]
    return docs, items + [(500, None), (501, "..."), (502, "unseen"), (None, "t3 t4"), (3, "t9 t9 T9"), items[0]]


@pytest.mark.parametrize("first_blocks, partitions", [(16, 3), (2, 12)])
def test_equals_scoring_all_pairs(spark, monkeypatch, first_blocks, partitions):
    monkeypatch.setattr(search, "FIRST_BLOCKS", first_blocks)
    docs, items = invented(partitions, 900, 60)
    got = search.rank_documents(spark.createDataFrame([(*d, "", "") for d in docs], DOCS).repartition(partitions),
                                spark.createDataFrame([(*i, "") for i in items], ITEMS))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items, 10)


def test_batches_of_queries_give_the_same_ranks(spark, monkeypatch):
    monkeypatch.setattr(search, "BATCH_BYTES", 1000)
    docs, items = invented(1, 100, 40)
    got = search.rank_documents(spark.createDataFrame([(*d, "", "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS), 3)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items, 3)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
