"""Periodic runs against a plain search through all lags."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadlens.llm import periodic_runs as pr


def _all_runs(words: list[str], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            part = words[start:start + length]
            if i > start and length >= max(min_words, min_repeats * period) and not any(
                    part[d:] == part[:-d] for d in range(1, period)):
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def _text(chance: random.Random) -> str:
    words: list[str] = []
    while len(words) < chance.randint(0, 150):
        words += [chance.choice("abc") for _ in range(chance.randint(1, 15))] * chance.randint(1, 7)
        if chance.random() < 0.3:
            words = words[:-chance.randint(1, len(words))]
    return " ".join(words)


@pytest.mark.parametrize("min_words,min_repeats", [(6, 4), (6, 3), (10, 3), (1, 3)])
def test_runs_match_a_search_through_all_lags(spark, min_words, min_repeats):
    chance = random.Random(min_words * 10 + min_repeats)
    texts = [*(_text(chance) for _ in range(300)), "", None, "a\xa0b\n" * 9, "x " * 50_000]
    docs = spark.createDataFrame([((1 << 53) + i if i else None, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = pr.with_runs(docs, min_words, min_repeats)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    for row in found.collect():
        text = texts[row.doc_id - (1 << 53) if row.doc_id else 0] or ""
        words = [w.decode() for w in text.encode().split()]
        wanted = _all_runs(words, min_words, min_repeats) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(r) for r in row.runs] == wanted
        dropped = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_long_period_that_holds_repeated_phrases():
    chance = np.random.default_rng(2)
    period = chance.integers(0, 2, 3000).astype(np.uint64)  # two words only, so short phrases come back soon
    assert (0, 14_993, 3000) in pr.find_runs(np.tile(period, 5)[:-7], 15_000)


def test_empty_table_and_few_repeats(spark):
    assert pr.with_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError, match="three times"):
        pr.with_runs(spark.createDataFrame([], "doc_id long, text string"), min_repeats=2)
