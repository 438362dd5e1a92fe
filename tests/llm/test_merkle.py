"""The manifest equals one computed row by row, and every proof finds exactly the tampered rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from closeout.llm import merkle
from closeout.llm.frames import in_split

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes, at):
    """Root of the nodes, and for node `at` the siblings with their sides."""
    path = []
    while len(nodes) > 1:
        run = at // 2 * 2
        path.append((nodes[run:at], nodes[at + 1:run + 2]))
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], path


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs}
    subroots = [climb([leaf(r) for r in trees[lang]], 0)[0] for lang in langs]
    out = []
    for k, lang in enumerate(langs):
        for i, r in enumerate(trees[lang]):
            path = climb([leaf(x) for x in trees[lang]], i)[1] + climb(subroots, k)[1]
            node = leaf(r, int(r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0))
            for left, right in path:
                node = h(*left, node, *right)
            root = climb(subroots, 0)[0]
            out.append((r[0], leaf(r), subroots[k], root, h(*(s for step in path for side in step for s in side)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 3, 12])
def test_manifest_equals_row_by_row_hashing(spark, height):
    rows = [(i * 3, f"text {i}", ("en", "de", "é", "z")[i % 4 if i % 5 else 0], "web", i) for i in range(75)]
    rows += [(1000, None, None, None, None), (1001, "", "lone", "", 0), (1002, "x" * 200_000, "en", "web", 5), (None, "no id", "en", "web", 1),
             (1003, "again", "de", "web", 5), (1003, "again", "de", "web", 5), (1004, "", "", "web", None)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = merkle.manifest(docs, in_split("doc_id", 7, 0), height).drop("version").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)
    assert any(not r.verified for r in got)


def test_a_version_shares_all_nodes_but_the_leaf_and_its_ancestors(spark):
    docs = spark.createDataFrame([(i, "t", "en", "s", 1, "", "") for i in range(9)], SCHEMA)
    rows = {r.doc_id: r for r in merkle.manifest(docs, F.col("doc_id") == 4).collect()}
    assert len(rows[4].version) == 5 and rows[4].version[-1] == rows[4].folded_root != rows[4].root
    assert all(r.version is None and r.verified for i, r in rows.items() if i != 4)


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
