"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain forms, and these are always redacted. Looser generators propose
further spans that may overlap, such as "jane (at) mail dot org" or "call 614 555 0117".
Boosted trees score each proposal by its format and by the words before it, and a threshold for
each kind, calibrated for precision on examples that were not fitted, selects the spans. The best
scored of overlapping proposals of a kind wins, and none may overlap a plain span.

Patterns run only around the characters they need ('@', '+', digits), found in one pass over the
bytes. Positions count characters. Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout.llm.boosting import Trees, fit_trees
from closeout.llm.frames import table
from closeout.llm.tokens import chunks, code_points, text_bytes

KINDS = ("email", "ip", "card", "phone")
PLAIN = {
    "email": (r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "A-Za-z0-9._%+@-"),
    "ip": (r"(?<![0-9])[0-9]++(\.[0-9]++){3}", "0-9."),
    "card": (r"[0-9]([\x20-]?[0-9])+", r"0-9\x20-"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"+\x20().0-9-"),
}
_HOST = r"(?:at|@) ?[)\]]? ?[\w-]{2,63}(?:(?:\.| ?[(\[]? ?dot ?[)\]]? )[A-Za-z]{2,12}){1,3}\b"
LOOSE = {
    "email": re.compile(r"[\w.+-]{2,64} ?[(\[]? ?" + _HOST),
    "ip": re.compile(r"(?<![\w.])\d{1,3}(?:(?: ?[(\[](?:\.|dot)[)\]] ?| \. | dot )\d{1,3}){3}(?![\w.])"),
    "card": re.compile(r"\b\d{4}[ ./_-]{1,3}\d{4}[ ./_-]{1,3}\d{4}[ ./_-]{1,3}\d{4}\b|\b3[47]\d{2}[ -]?\d{6}[ -]?\d{5}\b"),
    "phone": re.compile(r"\(?\b\d{2,4}\)?[ ./-]\d{3}[ ./-]\d{4}\b|\b00\d{1,3}[ ./-]?\d{2,4}(?:[ ./-]?\d{2,4}){2,3}\b"),
}
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "host", "server", "ping", "login"),
    "card": ("card", "visa", "credit", "pay", "mastercard", "amex"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "cell", "whatsapp"),
}
PRECISION = 0.98
_EMAIL_END = re.compile(_HOST)  # part of every loose e-mail address, and quicker to look for
_AT, _PLUS = ord("@"), ord("+")


def _class(characters: str) -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    marks[[b for b in range(128) if re.fullmatch(f"[{characters}]", chr(b))]] = True
    return marks


_MARKS = {kind: _class(characters) for kind, (_, characters) in PLAIN.items()}
_PLAIN = {kind: re.compile(pattern) for kind, (pattern, _) in PLAIN.items()}
_DIGIT = _class("0-9")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, span: str) -> bool:
    """Whether a match of the plain pattern is one of its kind."""
    if kind == "ip":
        return all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in span.split(".")))
    digits = re.sub("[^0-9]", "", span)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def matches(kind: str, run: str) -> Iterator[tuple[int, int]]:
    """The kind's matches in one run of its characters, in time proportional to the run.

    An e-mail address is found from its '@': the name reaches back to the characters that cannot be in one.
    """
    end = 0
    for m in _PLAIN[kind].finditer(run):
        start = m.start()
        if kind == "email":
            start = max(end, run.rfind("@", 0, start) + 1)
            if start == m.start():
                continue
        end = m.end()
        if valid(kind, run[start:end]):
            yield start, end


def plain_spans(data: np.ndarray, bounds: np.ndarray, kind: str) -> list[tuple[int, int]]:
    """Byte spans of the kind's plain form in all texts, leftmost first and without overlap.

    A match lies within one run of the pattern's characters, so only runs that hold enough of the
    needed characters are searched.
    """
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _MARKS[kind][data]
    begins, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    needed = {"email": data == _AT, "ip": data == ord("."), "card": _DIGIT[data], "phone": data == _PLUS}[kind]
    sums = np.concatenate([[0], np.cumsum(needed)])
    enough = sums[ends] - sums[begins] >= {"email": 1, "ip": 3, "card": 16, "phone": 1}[kind]
    spans = []
    for begin, end in zip(begins[enough].tolist(), ends[enough].tolist(), strict=True):
        cuts = bounds[np.searchsorted(bounds, begin, "right"):np.searchsorted(bounds, end)].tolist()
        for low, high in zip([begin, *cuts], [*cuts, end], strict=True):  # a run may cross from one text to the next
            run = data[low:high].tobytes().decode()
            spans += [(low + a, low + b) for a, b in matches(kind, run)]
    return spans


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """A proposal's format and context as numbers."""
    span, before = text[start:end], text[max(0, start - 40):start].lower()
    digits = re.sub(r"\D", "", span)
    words = re.findall(r"[\w-]+", before)[-3:]
    return [len(span), len(digits), span.count(" "), sum(c in ".-/" for c in span), float("(" in span or "[" in span),
            float("@" in span or re.search(r"\bat\b", span) is not None), float(re.search(r"[\[(] ?(at|dot) ?[\])]", span) is not None),
            float(re.search(r"\bdot\b", span) is not None), float(bool(digits) and luhn(digits)),
            float(max(map(int, re.findall(r"\d{1,9}", span)), default=0) <= 255),
            float(any(w.startswith(cue) for w in words for cue in CUES[kind])),
            float(before[-1:].isalnum() or before[-1:] in ("$", "#", "-", ".")), float(text[end:end + 1] in ("%", "-", "/"))]


def made_up_examples(n: int, seed: int) -> list[tuple[str, str, int, int, int]]:
    """Invented sentences with one proposal each: kind, text, start, end, and 1 if it is personal data."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    word = lambda: "".join(r.choice("abcdefghilmnoprstu") for _ in range(r.randint(3, 8)))
    rows = []
    while len(rows) < n:
        kind, real = r.choice(list(LOOSE)), r.random() < 0.5
        gap, cue = r.choice(" -."), r.choice(CUES[kind])
        if kind == "email":
            at, dot = r.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), (" at ", " dot ")])
            span = f"{word()}{at}{word()}{dot}{r.choice(['com', 'org', 'net'])}" if real else f"{word()} at {word()}.{r.choice(['com', 'org', 'net'])}"
            lead = f"{word()} {cue if r.random() < (.6 if real else .2) else word()} "
        elif kind == "ip":
            dot = r.choice(["[.]", "(.)", " . ", " dot ", "[dot]"])
            parts = [str(r.randint(0, 255 if real or r.random() < 0.4 else 999)) for _ in range(4)]
            span = dot.join(parts)
            real = real and all(int(p) <= 255 for p in parts)
            lead = f"{word()} {cue if real else r.choice([word(), 'version', 'section', 'part'])} "
        elif kind == "card":
            digits = number(15)
            digits += next(d for d in "0123456789" if luhn(digits + d) == real)
            span = gap.join(digits[i:i + 4] for i in range(0, 16, 4)).replace(gap, gap * r.choice([1, 2]))
            lead = f"{word()} {cue if r.random() < (.7 if real else .1) else r.choice([word(), 'serial', 'order'])} "
        else:
            span = r.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}{gap}{number(3)}{gap}{number(4)}",
                             gap.join([f"00{number(2)}", *(number(2) for _ in range(4))]), f"00{number(12)}"])
            lead = f"{cue} " if real else r.choice(["order ", "isbn ", "id ", "part ", f"{word()} ", "$", "#"])
            lead = f"{word()} {lead}"
        rows.append((kind, f"{lead}{span} {word()}", len(lead), len(lead) + len(span), int(real)))
    return rows


@cache
def span_models(examples: int = 2400, seed: int = 3) -> dict[str, tuple[Trees, float]]:
    """For each loose kind, trees and the lowest threshold that is precise on unseen examples."""
    rows, models = made_up_examples(examples, seed), {}
    for kind in LOOSE:
        own = [row for row in rows if row[0] == kind]
        x, y = np.array([features(*row[:4]) for row in own]), np.array([row[4] for row in own], dtype=float)
        half = len(own) * 2 // 3
        trees = fit_trees(x[:half], y[:half])
        score, truth = trees.score(x[half:]), y[half:]
        good = [t for t in np.unique(score) if truth[score >= t].mean() >= PRECISION and t >= 0.5]
        models[kind] = trees, float(min(good, default=1.1))
    return models


def extra_spans(text: str, taken: dict[str, list[tuple[int, int]]], models: dict[str, tuple[Trees, float]]) -> dict[str, list[tuple[int, int]]]:
    """Spans beyond the plain ones that the trees accept."""
    plain, added = [s for spans in taken.values() for s in spans], {}
    for kind, pattern in LOOSE.items():
        if kind == "email" and not _EMAIL_END.search(text):
            continue
        proposals = [m.span() for m in pattern.finditer(text) if all(m.end() <= a or m.start() >= b for a, b in plain)]
        if not proposals:
            continue
        trees, threshold = models[kind]
        scores = trees.score(np.array([features(kind, text, *p) for p in proposals]))
        for score, (start, end) in sorted(zip(scores, proposals, strict=True), key=lambda s: (-s[0], s[1])):
            if score >= threshold and all(end <= a or start >= b for spans in added.values() for a, b in spans):
                added.setdefault(kind, []).append((start, end))
    return added


def find_spans(texts: pa.Array, models: dict[str, tuple[Trees, float]]) -> tuple[list[dict], list[dict]]:
    """Each text's plain spans and all its spans, by kind, in characters."""
    data, bounds = text_bytes(texts)
    at = code_points(data)
    plain = [{kind: [] for kind in KINDS} for _ in range(len(texts))]
    for kind in KINDS:
        for start, end in plain_spans(data, bounds, kind):
            text = int(np.searchsorted(bounds, start, "right")) - 1
            plain[text][kind].append((int(at[start] - at[bounds[text]]), int(at[end] - at[bounds[text]])))
    every = []
    for text, spans in zip(texts.to_pylist(), plain, strict=True):
        extra = extra_spans(text, spans, models) if text else {}
        every.append({kind: sorted(spans[kind] + extra.get(kind, [])) for kind in KINDS})
    return plain, every


def listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    An `n_chars` column is brought up to date; all other columns stay as they are.
    """
    models = span_models()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part["text"].to_pylist()
                for i, spans in enumerate(find_spans(part["text"], models)[1]):
                    end = None
                    for a, b, kind in sorted(((a, b, k) for k in KINDS for a, b in spans[k]), reverse=True):
                        if end is None or b <= end:
                            texts[i] = f"{texts[i][:a]}<{kind}>{texts[i][b:]}"
                            end = a
                        else:  # it reaches into a span that is already replaced
                            texts[i] = f"{texts[i][:a]}<{kind}>{texts[i][end:]}"
                            end = a
                columns = dict(zip(part.schema.names, part.columns, strict=True)) | {"text": pa.array(texts, part["text"].type)}
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(clean, docs.schema)


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Each document's plain span counts and digest, and all its spans."""
    models = span_models()
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                plain, every = find_spans(part["text"], models)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), *(pa.array([len(p[k]) for p in plain], pa.int64()) for k in KINDS),
                     pa.array([hashlib.sha256(listed(p).encode()).hexdigest() for p in plain]), pa.array(map(listed, every), pa.string())],
                    names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All personal data found in every document."""
    return personal_data_spans(table(spark, root, "documents"))
