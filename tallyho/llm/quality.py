"""Quality filter: counted text statistics and a short-circuit cascade of rules, cheapest rejections first."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.fingerprints import WORDS
from tallyho.llm.scratch import text_or_empty

_SYMBOLS = re.compile(r"[#*$%&|<>]+")
SAMPLE_FRACTION, SAMPLE_PER_TASK = 0.01, 200
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def counts(text: str, words: list[str]) -> tuple[int, ...]:
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(map(len, _SYMBOLS.findall(text))), len(lines) - len(set(lines)),
            repeated_words(words))


# Each rule says whether a text is rejected, from the text, its words (never empty) and its counts.
RULES: dict[str, Callable[[str, list[str], tuple[int, ...]], bool]] = {
    "symbols": lambda text, words, n: 10 * n[2] > n[0],
    "word length": lambda text, words, n: not 2 * n[0] <= n[1] <= 15 * n[0],
    "repeated lines": lambda text, words, n: 10 * n[3] > 3 * (text.count("\n") + 1),
    "few letters": lambda text, words, n: 10 * sum(any(map(str.isalpha, w)) for w in words) < 7 * n[0],
    "shouting": lambda text, words, n: 2 * sum(map(str.isupper, words)) > n[0],
    "exclamations": lambda text, words, n: 5 * text.count("!") > n[0],
    "one word over and over": lambda text, words, n: 5 * Counter(words).most_common(1)[0][1] > 2 * n[0],
    "few different words": lambda text, words, n: len(set(words)) ** 2 < n[0],
}


def _base_failed(n: tuple[int, ...]) -> bool:
    return n[0] < 50 or 100 * n[4] > 50 * n[0]


def _trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spent, rejected, seen = Counter(), Counter(), 0
    for batch in batches:
        for text in batch.column("text").to_pylist()[:SAMPLE_PER_TASK - seen]:
            seen += 1
            words = WORDS.findall(text)
            if not words:
                continue
            n = counts(text, words)
            for name, rule in RULES.items():
                began = time.perf_counter()
                rejected[name] += rule(text, words, n)
                spent[name] += time.perf_counter() - began
    yield pa.RecordBatch.from_pydict({
        "rule": list(RULES), "seconds": [float(spent[r]) for r in RULES], "rejected": [rejected[r] for r in RULES]})


def rule_order(texts: DataFrame) -> list[str]:
    """The rules by rejections per second of work, most first, as measured on about one text in a hundred.

    A text is kept only if no rule rejects it, so the order changes the time taken but never a verdict.
    """
    trial = texts.sample(SAMPLE_FRACTION, seed=11).mapInArrow(_trial, "rule string, seconds double, rejected long")
    total = {r.rule: r.gain for r in trial.groupBy("rule").agg(
        (F.sum("rejected") / (F.sum("seconds") + F.lit(1e-9))).alias("gain")).collect()}
    return sorted(RULES, key=lambda rule: -total.get(rule, 0.0))


def _judge(order: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = WORDS.findall(text)
                n = counts(text, words)
                failed = _base_failed(n)
                rule = None if failed else next((r for r in order if RULES[r](text, words, n)), None)
                rows.append((*n, failed, not failed and rule is None))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.bool_()) for c in columns[5:])],
                names=["doc_id", *COUNTS, "base_failed", "kept"])
    return run


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A null or blank text has no words and
    fails. Too short or mostly repeated texts fail at once; the others pass the cascade until a rule rejects them.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text"))
    return texts.mapInArrow(_judge(rule_order(texts.select("text"))), "doc_id long, " + ", ".join(
        f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
