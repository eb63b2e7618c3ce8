"""The weighted draw against a plain computation over all documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from roadlens.llm import resampling as rs
from tests.conftest import data_dir


def _features(text: str | None) -> tuple[int, list[int]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def _draw(docs: list[tuple], target: list) -> dict:
    """n_features, weight, score and rank by doc_id, in plain Python."""
    found = {doc: _features(text) for doc, text in docs}
    s, t = (Counter(b for _, features in texts for b in features) for texts in (found.values(), map(_features, target)))
    share = (sum(s.values()) + 10_000) / (sum(t.values()) + 10_000)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * share))
    rows = {}
    for doc, (words, features) in found.items():
        weight = sum(map(gain, features)) // len(features) if features else 0
        drawn = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    long_enough = sorted((-row[3], doc) for doc, row in rows.items() if row[0] >= 20)
    for rank, (_, doc) in enumerate(long_enough[:len(long_enough) * 25 // 100], 1):
        rows[doc][4] = rank
    return {doc: tuple(row[1:]) for doc, row in rows.items()}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_draw_matches_a_plain_computation(spark, dataset):
    base = data_dir(dataset)
    rows = {r.doc_id: tuple(r)[1:] for r in rs.resampled_documents(spark, base).collect()}
    texts = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    wanted = _draw(texts, [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()])
    assert rows == wanted and any(row[3] for row in rows.values())


def test_selection_finds_each_place_among_ties(spark):
    chance = random.Random(4)
    keys = [(chance.randint(0, 9), chance.randint(0, 30)) for _ in range(700)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(5)
    for k in (1, 2, 350, 699, 700):
        assert rs._kth_key(table, k, seed=k) == sorted(keys)[k - 1]


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1 << 60, text, "a")] * 50 + [(None, text, "b")] * 10 + [(5, None, "c"), (6, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    found = rs.resample(docs, docs.limit(0)).collect()
    assert len(found) == 62 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 16))  # 25 % of 60
    assert all(r.weight == 0 and r["rank"] is None for r in found if r.n_words == 0)
    assert rs.resample(docs.limit(0), docs).count() == 0
