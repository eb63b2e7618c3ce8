"""Token counts of prefixes against the tokenizer itself, which encodes every prefix anew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import token_prefixes as tp

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'re", "'l", "'s", "!", "..", "====", "1", "23", "é", "ß", "ж", "한국", "日", "😀",
         "<|endoftext|>", "<|end", "\x1c", "\x85", "\xa0", " ", "　", "hello", " world", "͸", "\U0001e900", "-", "'", "\x00"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tp.tokenizer_file())


def _encoded(tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_of_mixed_texts(tokenizer):
    chance, counter = random.Random(1), tp.PrefixCounter(tp.tokenizer_file())
    for _ in range(800):
        text = "".join(chance.choice(PARTS) for _ in range(chance.randint(0, 12)))
        assert counter.counts(text).tolist() == [_encoded(tokenizer, text[:i]) for i in range(len(text) + 1)], repr(text)


def test_stored_counts_answer_questions(spark, tokenizer):
    texts = ["It wasn't  there. " * 40, "", None, "x" * 30_000, "é日 " * 500]
    rows = [(None if i == 1 else (1 << 53) + i, text, f"n{i}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens string").union(
        spark.createDataFrame(rows[:1], "doc_id long, text string, prefix_tokens string"))
    stored = tp.with_prefix_tokens(docs, tp.tokenizer_file())
    assert stored.columns == ["doc_id", "prefix_tokens"]
    found = stored.select("doc_id", tp.token_count().alias("n"), tp.fitting_chars(100).alias("fits"),
                          tp.token_count(chars=F.lit(0)).alias("none")).collect()
    assert len(found) == 6 and {r.doc_id for r in found} == {r[0] for r in rows}  # exact beyond 2^53, nulls included
    for row in found:
        text = next(t or "" for i, t, _ in rows if i == row.doc_id)
        assert row.n == _encoded(tokenizer, text) and row.none == 0
        assert _encoded(tokenizer, text[:row.fits]) <= 100
        assert row.fits == len(text) if row.n <= 100 else _encoded(tokenizer, text[:row.fits + 1]) > 100
    assert tp.with_prefix_tokens(docs.limit(0), tp.tokenizer_file()).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        tp.PrefixCounter(tp.tokenizer_file("word_bpe_49k.json"))
