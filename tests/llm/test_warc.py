"""Archives read back whole, with the headers that the format demands."""

from __future__ import annotations

import gzip
import hashlib

from closeout.llm.warc import headers, normalise_archives, read_records, records_in, with_originals, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, archive string"


def archived(spark, scratch, rows):
    pages = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    archives = write_archives(with_originals(pages), f"{scratch}/crawl")
    return read_records(normalise_archives(archives, f"{scratch}/crawl", f"{scratch}/records"), f"{scratch}/records")


def test_copies_are_revisits_of_the_largest_id(spark, scratch):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    rows = [(1, "http://a.example/x y", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", "z" * 3_000_000), (None, "u", short)]
    got = {r.page_id: tuple(r)[1:] for r in archived(spark, scratch, rows).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        kind = ("revisit", 2) if page_id == 1 else ("response", None)
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    heads = []
    for path in scratch.glob("records/*.warc.gz"):
        with gzip.open(path) as stream:
            heads += [headers(r)[0] for r in records_in(stream)]
    assert len(heads) == len(rows)
    assert all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= h.keys() for h in heads)
    assert [("WARC-Profile" in h, "WARC-Refers-To" in h) for h in heads if h["WARC-Type"] == "revisit"] == [(True, True)]


def test_no_pages(spark, scratch):
    assert archived(spark, scratch, []).count() == 0
