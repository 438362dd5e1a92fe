"""Plain spans equal a search with the whole patterns, and very long runs neither fail nor take long. All data is made up."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from closeout.llm.personal_data import KINDS, find_spans, luhn, span_models

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind, span):
    digits = re.sub("[^0-9]", "", span)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in span.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_plain_spans_equal_a_search_of_each_text():
    rng = random.Random(4)
    alphabets = ["a1@.- ", "0123. -", "+12() .-9", "é@a.b+5 ", "4 -"]
    texts = ["".join(rng.choices(a, k=rng.randrange(80))) for a in alphabets for _ in range(400)]
    texts += ["4111 1111 1111 1111", "+1 (614) 555-0117, 10.0.0.1", "@b.c@d.e", "a@b.c@d.e", None, ""]
    plain, _ = find_spans(pa.array(texts, pa.string()), span_models())
    for text, spans in zip(texts, plain, strict=True):
        assert spans == {k: [m.span() for m in re.finditer(PATTERNS[k], text or "") if accepted(k, m[0])] for k in KINDS}


@pytest.mark.parametrize("text, spans", [("0" * 5000 + ".1.1.1", 1), ("9" * 5000 + ".1.1.1", 0), ("a" * 1_000_000 + "@", 0), ("a" * 1_000_000 + "@b.c", 1),
                                         ("7" * 1_000_000 + "..1.", 0), ("+" * 300_000 + "1 2", 0), ("@" * 300_000 + "b.c", 0)])
def test_very_long_runs(text, spans):
    start = time.process_time()
    plain, _ = find_spans(pa.array([text]), span_models())
    assert sum(len(plain[0][k]) for k in ("email", "ip")) == spans
    assert time.process_time() - start < 30


@pytest.mark.parametrize("text, kind", [("please call 00442071838750 today", "phone"), ("our phone 0033 14 26 85 30 is open", "phone"),
                                        ("the server 10[.]20[.]30[.]40 answers", "ip"), ("mail jane (at) post (dot) org now", "email")])
def test_looser_forms_are_found(text, kind):
    _, every = find_spans(pa.array([text]), span_models())
    assert len(every[0][kind]) == 1
