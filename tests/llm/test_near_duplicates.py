"""Near-duplicate classes against a comparison of all pairs, and components extended by new links."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from closeout.llm.components import components
from closeout.llm.near_duplicates import SIMILARITY, near_duplicate_classes


def roots(nodes, links):
    root = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def test_classes_equal_a_comparison_of_all_pairs(spark):
    # invented texts: groups of copies with one to eight changed words, some beyond the similarity
    draw = random.Random(7)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(120)] + ["again and again"] * draw.randrange(4)
        for copy in range(8):
            words = list(base)
            for at in draw.sample(range(120), copy):
                words[at] = f"x{draw.randrange(5000)}"
            texts.append(" ".join(words))
    bags = [shingles(text) for text in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if similarity(bags[a], bags[b]) >= SIMILARITY]
    classes = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {row.doc_id: row.class_id for row in classes.collect()} == roots(range(len(texts)), links)


def test_a_similar_pair_is_found_among_many_variants(spark):
    # an invented form: two texts have one changed word, all others four, which is too many for a link
    draw = random.Random(7)
    pair = sorted(draw.sample(range(2000), 2))
    texts = []
    for variant in range(2000):
        words = [f"w{at}" for at in range(120)]
        for at in draw.sample(range(5, 115, 6), 1 if variant in pair else 4):
            words[at] = f"v{variant}at{at}"
        texts.append(" ".join(words))
    assert similarity(*(shingles(texts[at]) for at in pair)) >= SIMILARITY
    classes = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [[row.class_id, row.doc_id] for row in classes.where("doc_id <> class_id").collect()] == [pair]


def test_components_are_extended_by_new_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)]
    early, late = (spark.createDataFrame(part, "a bigint, b bigint") for part in (links[:25], links[25:]))
    found = {row.node: row.root for row in components(late, components(early)).collect()}
    want = roots(range(60), links)
    assert all(found.get(node, node) == want[node] for node in range(60))
    assert components(early.limit(0)).count() == 0
