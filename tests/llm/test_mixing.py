"""The source mix fills each target with every document that still fits."""

from __future__ import annotations

from closeout.llm.mixing import mix_sources


def test_a_long_document_does_not_shut_out_short_ones(spark):
    # invented texts: source a has 200 words and a target of 120, its long text alone has 150
    rows = [(0, "a", "long " * 150), *((i, "a", f"short{i}") for i in range(1, 51)), (51, "b", "other " * 40)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), (1, 1))
    taken = {row.doc_id: (row.copies, len(row.shards)) for row in mix.documents.collect()}
    assert taken == {0: (0, 0), **{i: (1, 1) for i in range(1, 51)}, 51: (3, 3)}
