"""Every document operator on small invented texts with nulls, repeats and clashing columns, and on no rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from closeout.llm import (fingerprints, importance, language_model, mixing, near_duplicates, packing, personal_data,
                          quality_rules, toxicity, warc)

WORDS = "amber birch cedar dune elm fern grove heath iris juniper kelp larch moss nettle oak pine".split()
PROSE = [" ".join(WORDS[(i * k + k * k) % 16] + str((i * k) % 7) for i in range(60)) for k in range(1, 7)]
# the personal data below is made up for the test
ROWS = [(1, PROSE[0], "a"), (2, PROSE[0], "a"), (3, PROSE[0] + " coda", "b"), (4, None, None), (5, "", "b"), (6, " \n\t", "b"),
        (7, PROSE[1] + " mail jo.doe@post.example.com now", "c"), (7, PROSE[1] + " mail jo.doe@post.example.com now", "c"),
        (None, PROSE[2], "c"), (8, "idiot " * 3000, None), (9, PROSE[3], ""), (10, PROSE[4] + " call +1 (614) 555-0117", "a")]
SCHEMA = "doc_id bigint, text string, source string, kept string, n_words string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in ROWS], SCHEMA)


def packed(docs):
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def toxic(docs):
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") == 8).cast("int").alias("toxic")).distinct()
    return toxicity.score_toxicity(docs, toxicity.fit_model(docs, labels))


def archived(docs, folder):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))
    archives = warc.write_archives(warc.with_originals(pages), f"{folder}/crawl")
    return warc.read_records(warc.normalise_archives(archives, f"{folder}/crawl", f"{folder}/records"), f"{folder}/records")


JOBS = {
    "quality": quality_rules.judge_documents,
    "fingerprints": fingerprints.edited_likeness,
    "near_duplicates": near_duplicates.near_duplicate_classes,
    "personal_data": personal_data.personal_data_spans,
    "mix": lambda docs: mixing.mix_sources(docs).documents,
    "importance": lambda docs: importance.resample(docs, docs, 0.5),
    "language_model": lambda docs: language_model.score_documents(docs, F.lit(False)),
    "toxicity": toxic,
}


@pytest.mark.parametrize("name", JOBS)
def test_one_result_for_each_row_and_none_for_no_rows(docs, name):
    assert JOBS[name](docs).count() == len(ROWS)
    assert JOBS[name](docs.limit(0)).count() == 0


def test_packing_places_every_document(docs):
    rows = packed(docs).collect()
    assert sorted((r.doc_id or 0) for r in rows if r.piece == 0) == sorted((r[0] or 0) for r in ROWS)
    assert packed(docs.limit(0)).count() == 0


def test_archives_read_back_with_revisits(docs, scratch):
    rows = {r.page_id: r for r in archived(docs.where("doc_id between 7 and 8 or doc_id is null or doc_id = 4"), scratch).collect()}
    assert rows[8].payload_bytes == 18000 and rows[8].record_type == "response"
    assert rows[4].payload_bytes == 0 and None in rows


def test_near_duplicates_leave_one_of_each_class(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 10]


def test_redaction_replaces_spans_only(docs):
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert texts[7] == PROSE[1] + " mail <email> now"
    assert texts[10] == PROSE[4] + " call <phone>"
    assert texts[9] == PROSE[3] and texts[4] is None


def test_mix_takes_whole_documents_near_each_target(docs):
    taken = mixing.mix_sources(docs).documents.withColumn("taken", F.col("size") * F.col("copies")).collect()
    assert all(r.copies <= 3 and len(r.shards) == r.copies for r in taken)
    sizes = {i: len(re.findall(r"\S+", t or "")) for i, t, _ in ROWS}
    assert all(r["size"] == sizes[r.doc_id] for r in taken)
