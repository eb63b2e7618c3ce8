"""Find documents that repeat themselves, by the characters their repeats cover.

Word n-grams of several lengths are compared by rolling hashes in NumPy. A character
counts once however many repeated n-grams cover it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.tables import corpus_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
BASE_LENGTH = 5
#: Largest share of a text's word characters that repeated n-grams of a length may cover.
MAX_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of the word characters that may lie in repeats of earlier lines.
MAX_LINE_COVERAGE = 0.20
MIN_WORDS = 10

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, ngram_coverage array<double>, "
          "line_coverage double, kept boolean")


def _word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit number per word, equal for equal words of this text."""
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    ids = (ids + np.uint64(1)) * _STEP
    ids = (ids ^ (ids >> np.uint64(29))) * _MIX
    return ids ^ (ids >> np.uint64(32))


def repeated_words(windows: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Mask of the words inside windows of ``n`` words that occur twice or more."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return np.zeros(n_words, bool)
    twice = np.zeros(len(windows) + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(n_words + 1, np.int64)
    starts = np.flatnonzero(twice)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The values of SCHEMA after doc_id for one text."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    chars = int(lengths.sum())
    coverage = dict.fromkeys(MAX_NGRAM_COVERAGE, 0.0)
    n_repeat = 0
    if n > BASE_LENGTH:
        hashes = _word_hashes(words)
        rolling = hashes
        with np.errstate(over="ignore"):
            for size in range(2, max(MAX_NGRAM_COVERAGE) + 1):
                if n <= size:
                    break
                rolling = rolling[:-1] * _STEP + hashes[size - 1:]
                if size in coverage:
                    mask = repeated_words(rolling, size, n)
                    coverage[size] = float(lengths[mask].sum() / chars)
                    if size == BASE_LENGTH:
                        n_repeat = int(mask.sum())
                    if not mask.any():
                        break  # no longer n-gram can repeat either
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            if found := WORD.findall(line):
                dup_lines += 1
                dup_chars += sum(map(len, found))
        else:
            seen.add(line)
    lines = dup_chars / chars if chars else 0.0
    failed = n < MIN_WORDS or 100 * n_repeat > 20 * n
    kept = not failed and lines <= MAX_LINE_COVERAGE and all(
        coverage[k] <= most for k, most in MAX_NGRAM_COVERAGE.items())
    return (n, chars, len(SYMBOL.findall(text)), dup_lines, n_repeat, failed,
            list(coverage.values()), lines, kept)


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for batch in batches:
        rows = [measure(text) for text in batch["text"]]
        out = pd.DataFrame(rows, columns=names[1:])
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object))
        yield out


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measure the repetition of each row of ``docs`` (``doc_id``, ``text``).

    Returns SCHEMA: counts of words, their characters, symbols, repeated lines and
    words inside repeated 5-word windows; ``ngram_coverage`` per length of
    MAX_NGRAM_COVERAGE; ``kept`` is false when the base rule or a coverage limit fails.
    A null text counts as empty and, with fewer than 10 words, is not kept. Null or
    repeated ids pass through; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInPandas(_measure_batches, SCHEMA)


def repetition_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repetition report over all documents."""
    return repetition_report(corpus_table(spark, base_dir, "documents"))
