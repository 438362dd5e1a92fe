"""Measures equal a plain count over each text, and the cascade spares later rules the rejected texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from closeout.llm.quality_rules import MEASURES, RULES, Rule, first_rejection, judge_documents
from closeout.llm.tokens import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    rng = random.Random(6)
    words = ["oak", "ELM", "#$%", "é日本", "a", "fern", "x" * 30] + [f"w{i}" for i in range(40)]
    made = ["".join(rng.choice(words[:rng.choice([3, 47])]) + rng.choice(" \n\t ") for _ in range(rng.randrange(90))) for _ in range(300)]
    return [*made, None, "", " \n ", "a b c d e " * 40, "row one\n" * 9, "z" * 200_000, "SHOUT AND " * 8, made[0]]


def measured(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(*r, "", "") for r in rows], "doc_id bigint, text string, kept string, n_words string")
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in judge_documents(docs, measures=True).collect()}
    assert got == {i: measured(t) for i, t in rows}


def test_any_order_of_rules_rejects_the_same_texts():
    words = words_of(pa.array(texts()))
    each = np.any([rule.rejects(words) for rule in RULES], axis=0)
    for order in (RULES, RULES[::-1]):
        assert ((first_rejection(words_of(pa.array(texts())), list(order)) >= 0) == each).all()


def test_rejected_texts_leave_no_bytes_to_the_next_rule():
    seen = []

    def watch(w):
        seen.append((len(w.lo), len(w.data)))
        return np.zeros(len(w.lo), dtype=bool)

    first_rejection(words_of(pa.array(["keep", "drop" * 1000, "keep"])), [Rule("long", lambda w: w.hi - w.lo > 9), Rule("watch", watch)])
    assert seen == [(2, 8)]
