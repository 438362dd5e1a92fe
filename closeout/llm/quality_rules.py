"""Document quality rules as a short-circuit cascade.

Each rule rejects documents by one measure of the whole text. Rules differ in cost: counting
symbols is one pass over bytes, finding repeated passages sorts every five-word window. A
sample of the documents shows what each rule costs and how much it rejects; the cascade then
runs the rules with the most rejections per second first, and each later rule sees only the
documents that are left. The order changes the time and which rule is named for a document that
several reject, never the set of documents kept.

Null and empty texts have no words and are rejected as too short. An input column named
like an output column is replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeout.llm.frames import table
from closeout.llm.tokens import Words, chunks, code_points, mix, span_hashes, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SAMPLE_ROWS = 4000
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, dtype=bool)
_LOWER[97:123] = True


def once(measure: Callable[[Words], np.ndarray]) -> Callable[[Words], np.ndarray]:
    """The measure, taken once of a batch of texts and carried over to those that are left."""
    @wraps(measure)
    def taken(w: Words) -> np.ndarray:
        if measure.__name__ not in w.known:
            w.known[measure.__name__] = measure(w)
        return w.known[measure.__name__]

    return taken


@once
def word_chars(w: Words) -> np.ndarray:
    """Characters inside words."""
    at = code_points(w.data)
    return w.word_sums(at[w.ends] - at[w.starts])


@once
def symbols(w: Words) -> np.ndarray:
    """Characters among # * $ % & | < >."""
    return w.byte_sums(_SYMBOL[w.data])


@once
def lines(w: Words) -> np.ndarray:
    """Lines that hold a word, and how many of them equal an earlier line of their text."""
    breaks = np.flatnonzero(w.data == 10)
    low, high = np.searchsorted(breaks, w.lo), np.searchsorted(breaks, w.hi)
    n = high - low + 1
    text = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    padded = np.append(breaks, 0)
    begin = np.where(nth == 0, w.lo[text], padded[np.maximum(low[text] + nth - 1, 0)] + 1)
    end = np.where(nth == n[text] - 1, w.hi[text], padded[np.minimum(low[text] + nth, len(breaks))])
    full = np.searchsorted(w.starts, end) > np.searchsorted(w.starts, begin)
    begin, end, text = begin[full], end[full], text[full]
    total = np.bincount(text, minlength=len(n))
    keys = mix(span_hashes(w.data, begin, end) + mix(text))
    _, one = np.unique(keys, return_index=True)
    return np.stack([total, total - np.bincount(text[one], minlength=len(n))])


@once
def repeated_words(w: Words) -> np.ndarray:
    """Words inside a window of five words that the text holds at least twice."""
    at, keys = w.windows(WINDOW)
    keys = mix(keys + mix(w.text_of[at]))
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice = at[order[same[1:] | same[:-1]]]
    steps = np.zeros(len(w.hashes) + 1, dtype=np.int32)
    steps[twice] += 1
    np.subtract.at(steps, twice + WINDOW, 1)
    return w.word_sums(np.cumsum(steps[:-1]) > 0)


@dataclass(frozen=True)
class Rule:
    """A named test that is true for the texts to reject."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def too_short(w: Words) -> np.ndarray:
    return w.counts < MIN_WORDS


def repeats_passages(w: Words) -> np.ndarray:
    return 100 * repeated_words(w) > MAX_REPEAT_PERCENT * w.counts


def mostly_symbols(w: Words) -> np.ndarray:
    """More than three symbols for ten words, as in menus and decorated text."""
    return 10 * symbols(w) > 3 * w.counts


def repeats_lines(w: Words) -> np.ndarray:
    """Over 30% of the lines repeat an earlier one, in a text of at least four lines."""
    total, repeats = lines(w)
    return (total >= 4) & (10 * repeats > 3 * total)


def shouts(w: Words) -> np.ndarray:
    """Over 70% of the Latin letters are capitals."""
    upper, lower = w.byte_sums(_UPPER[w.data]), w.byte_sums(_LOWER[w.data])
    return 10 * upper > 7 * (upper + lower)


def odd_word_length(w: Words) -> np.ndarray:
    """The mean word has fewer than 2 or more than 20 characters."""
    chars = word_chars(w)
    return (chars < 2 * w.counts) | (chars > 20 * w.counts)


RULES = (
    Rule("too_short", too_short),
    Rule("repeats_passages", repeats_passages),
    Rule("mostly_symbols", mostly_symbols),
    Rule("repeats_lines", repeats_lines),
    Rule("shouts", shouts),
    Rule("odd_word_length", odd_word_length),
)
_PROFILE = T.StructType([T.StructField("rule", T.StringType()), T.StructField("seconds", T.DoubleType()),
                         T.StructField("rejected", T.LongType()), T.StructField("seen", T.LongType())])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_profile(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """What each rule costs and rejects on a random sample of about `sample_rows` documents."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part["text"])
                for rule in rules:
                    start = time.thread_time()
                    rejected = int(rule.rejects(words).sum())
                    yield pa.RecordBatch.from_pylist([{"rule": rule.name, "rejected": rejected, "seen": part.num_rows,
                                                       "seconds": time.thread_time() - start}],
                                                     schema=pa.schema([("rule", pa.string()), ("seconds", pa.float64()),
                                                                       ("rejected", pa.int64()), ("seen", pa.int64())]))

    rows = max(1, docs.count())
    sample = docs.select("text").sample(min(1.0, sample_rows / rows), seed=7)
    return (sample.mapInArrow(measure, _PROFILE).groupBy("rule")
            .agg(*(F.sum(c).alias(c) for c in ("seconds", "rejected", "seen"))))


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents per second of work on the sample, most first."""
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in rule_profile(docs, rules, sample_rows).collect()}
    return sorted(rules, key=lambda rule: -gain.get(rule.name, 0.0))


def first_rejection(words: Words, rules: list[Rule]) -> np.ndarray:
    """Per text the number of the first rule that rejects it, or -1; later rules skip rejected texts."""
    verdict = np.full(len(words.lo), -1)
    left = np.arange(len(words.lo))
    for number, rule in enumerate(rules):
        if not len(left):
            break
        rejected = rule.rejects(words)
        verdict[left[rejected]] = number
        if rejected.any():
            left, words = left[~rejected], words.take(~rejected)
    return verdict


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: bool = False) -> DataFrame:
    """The documents with `kept` and `rejected_by`, the first rule of the cascade that rejects them.

    With `measures`, the text is left out and the counts named in MEASURES come instead.
    """
    ordered = cascade_order(docs, rules)
    made = {*(MEASURES if measures else ()), "kept", "rejected_by"}
    source = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in made])
    carried = [f for f in source.schema.fields if not (measures and f.name == "text")]
    schema = T.StructType(carried + [T.StructField(c, T.LongType()) for c in MEASURES if measures]
                          + [T.StructField("kept", T.BooleanType()), T.StructField("rejected_by", T.StringType())])
    names = np.array([r.name for r in ordered] + [None], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part["text"])
                columns = {f.name: part[f.name] for f in carried}
                if measures:  # taken of all texts, so that the rules find them done
                    counts = (words.counts, word_chars(words), symbols(words), lines(words)[1], repeated_words(words))
                    columns |= {c: pa.array(v, pa.int64()) for c, v in zip(MEASURES, counts, strict=True)}
                verdict = first_rejection(words, ordered)
                columns["kept"] = pa.array(verdict < 0)
                columns["rejected_by"] = pa.array(names[verdict], pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return source.mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that every rule accepts, with their own columns."""
    return judge_documents(docs, rules).where("kept").select([F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, with the cascade's verdict."""
    judged = judge_documents(table(spark, root, "documents").select("doc_id", "text"), measures=True)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))
