"""The index finds the neighbours of a full search, and held-out labels are predicted well."""

from __future__ import annotations

import random

import numpy as np

from closeout.llm.toxicity import BlockMaxIndex, fit_model, score_toxicity


def test_nearest_equal_a_full_cosine_search():
    rng = np.random.default_rng(3)
    n, vocabulary = 700, 400
    counts = rng.poisson(0.02 + 3 / (1 + np.arange(vocabulary)), (n, vocabulary))
    counts[300:320] = counts[299]  # copies tie
    counts[:, 0] += 1
    toxic = (counts[:, 7] > 0).astype(float)
    row, term = np.nonzero(counts)
    index = BlockMaxIndex(toxic, row, term.astype(np.uint64) * 5, counts[row, term])
    weights = np.zeros(vocabulary)
    weights[(index.terms // 5).astype(int)] = index.weights
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weights
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = list(range(0, n, 7))
    # every text also has a term that no example has
    terms = [np.append(np.flatnonzero(counts[i]) * 5, 9_999).astype(np.uint64) for i in asked]
    held = [np.append(counts[i][counts[i] > 0], 1) for i in asked]
    nearest = index.nearest(len(asked), np.repeat(np.arange(len(asked)), list(map(len, terms))), np.concatenate(terms), np.concatenate(held), 15)
    for i, (rows, near) in zip(asked, nearest, strict=True):
        length = np.hypot(np.linalg.norm(vectors[i]), index.unseen)
        full = unit @ (vectors[i] / length)
        assert rows.tolist() == np.lexsort((np.arange(n), -full.round(12)))[:15].tolist()
        assert np.allclose(near, full[rows])


def test_held_out_texts_with_insults_score_high(spark):
    # "oaf" and "twit" stand for insults in these invented texts; some clean texts hold one rare odd word
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(800):
        text = rng.choices(words, k=rng.randrange(20, 80))
        if i % 6 == 0:
            text[::12] = ["oaf", "Twit!"] * (len(text[::12]) // 2) + ["oaf"] * (len(text[::12]) % 2)
        rows.append((i, " ".join(text), i % 6 == 0))
    docs = spark.createDataFrame([(i, t, "", "") for i, t, _ in rows] + [(900, None, "", ""), (901, "", "", "")], "doc_id bigint, text string, score string, terms string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows if i % 4], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, fit_model(docs, labels)).collect()}
    held = [(got[i].score >= 0.5) == bad for i, _, bad in rows if i % 4 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert got[900].score == got[901].score < 0.5 and got[900].evidence == []
    assert all(len(got[i].evidence) == 15 for i in range(800))


def test_labels_of_one_class_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "", ""), (2, "c", "", "")], "doc_id bigint, text string, score string, terms string")
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    assert all(r.score < 0.5 for r in score_toxicity(docs, fit_model(docs, labels)).collect())
    assert score_toxicity(docs.limit(0), fit_model(docs.limit(0), labels)).count() == 0
