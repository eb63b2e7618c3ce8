"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch with a smallest period: words that many places apart are equal. Seeds are
word sequences as long as any run of the wanted lags must repeat. A sequence at least as long as the
period comes back for the first time exactly one period later, so pairing each occurrence with
the next one finds every run, without all pairs. Each pair is extended along its diagonal, and
a table per lag of what is covered already keeps a run from being extended twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.arrow_rows import with_text_columns

#: A run has at least so many words, and repeats its period at least so many times.
MIN_WORDS = 6
MIN_REPEATS = 4
#: Words that are compared at once when a pair is extended.
STRIDE = 256


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def lag_ranges(longest: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int]]:
    """(first lag, seed words) of each range of lags that runs in ``longest`` words may have.

    A run of lag q repeats at least max(min_words - q, (min_repeats - 1) q) words. The seed has as many as all
    lags from the range's first on guarantee, and the range ends with the lag that equals it.
    """
    ranges, lag = [], 1
    while max(min_words, min_repeats * lag) <= longest:
        seed = min(max(min_words - q, (min_repeats - 1) * q) for q in range(lag, max(lag, min_words) + 1))
        ranges.append((lag, seed))
        lag = seed + 1
    return ranges


def seed_pairs(words: np.ndarray, first_lag: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``seed`` words come back after ``first_lag`` to ``seed`` words, and those lags."""
    grams, size = words, 1
    while size * 2 <= seed:
        grams, size = _mixed(grams[:-size], grams[size:]), size * 2
    if size < seed:
        grams = _mixed(grams[:len(words) - seed + 1], grams[seed - size:])
    order = np.argsort(grams, kind="stable")
    lags = np.diff(order)
    found = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (lags >= first_lag) & (lags <= seed))
    places = order[found]
    by_place = np.argsort(places)
    return places[by_place], lags[found][by_place]


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the one ``lag`` later."""
    count = 0
    while True:
        if step > 0:
            low, high = at + count, min(at + count + STRIDE, len(words) - lag)
        else:
            low, high = max(0, at - count - STRIDE + 1), at - count + 1
        if low >= high:
            return count
        differ = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(differ):
            return count + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        count += high - low


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words`` (64-bit numbers), by start and period.

    ``longest`` bounds the length of a run. Texts may follow each other if a word that occurs only once parts them.
    """
    runs = set()
    for first_lag, seed in lag_ranges(min(longest, len(words)), min_words, min_repeats):
        covered: dict[int, int] = {}
        places, lags = seed_pairs(words, first_lag, seed)
        for place, lag in zip(places.tolist(), lags.tolist()):
            if place < covered.get(lag, 0):
                continue
            end = place + _matching(words, place, lag, 1)
            start = place - _matching(words, place - 1, lag, -1)
            covered[lag] = end
            if end - start + lag >= max(min_words, min_repeats * lag):
                runs.add((start, end - start + lag, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of_texts(texts: list[str], min_words: int, min_repeats: int) -> list[pa.Array]:
    """The runs of each text and its words without their repetitions."""
    split = [text.encode().split() for text in texts]  # at ASCII white space only
    numbers: dict[bytes, int] = {}
    starts = np.cumsum([0, *(len(words) + 1 for words in split)], dtype=np.int64)
    coded = np.empty(starts[-1], np.uint64)
    for i, words in enumerate(split):
        coded[starts[i]:starts[i + 1] - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
        coded[starts[i + 1] - 1] = (1 << 63) + i  # parts the texts
    runs: list[list[dict]] = [[] for _ in texts]
    for start, length, period in find_runs(coded, max(map(len, split), default=0), min_words, min_repeats):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append({"start": start - int(starts[text]), "length": length, "period": period})
    for i, found in enumerate(runs):
        if found:
            keep = np.ones(len(split[i]), bool)
            for run in found:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            split[i] = [split[i][j] for j in np.flatnonzero(keep)]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return [pa.array(runs, kind), pa.array([b" ".join(words).decode() for words in split])]


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text.

    ``runs`` lists start (word number from 0), length and period of each stretch of at least ``min_words`` words
    and ``min_repeats`` (3 or more) periods that no neighbouring word extends. ``collapsed`` has the words that are in no run
    after its first period, joined by one space. Words lie between ASCII white space; a null text has none.
    """
    if min_repeats < 3:
        raise ValueError("seeds grow with the lag only if runs repeat their period at least three times")
    return with_text_columns(docs, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
                             lambda: lambda texts: _runs_of_texts(texts, min_words, min_repeats))
