"""Corpus operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from roadlens.llm import (chat_format, components, decontamination, kd_sharding, ngram_join, packing,
                          repetition, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, rank int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n))


def documents(spark, texts):
    """Rows with clashing extra columns; the ids are the places in ``texts``."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null id, repeated rows, a very long text."""
    base = documents(spark, [None, "", words(1, 40), words(2, 30_000), "one", "\n\n", words(1, 40)])
    return base.union(base.where("doc_id in (1, 2)")).union(
        spark.createDataFrame([(None, words(3, 20), None, None, None, None, None)], SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_url_rules_and_trees(spark):
    urls = ["http://A.Example.ORG/es/1", "https://x.example.org/en/19?q=1", "http://b.org/x", "http://c.com/fr/a#b",
            "http://c.com/de/a", "http://notorg/x", "no address", None, "http://c.com?u=http://b.org/x", "http://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, trees=2).collect()}
    assert [got[i].rule for i in range(10)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/",
                                                None, None, None, None, None]
    assert (got[0].host, got[0].path) == ("a.example.org", "/es/1") and (got[8].host, got[8].path) == ("c.com", "")
    assert (got[7].host, got[7].path) == ("", "") and {r.verdict for r in got.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    docs = documents(spark, [words(i, 5 + i % 60) for i in range(600)])
    got = kd_sharding.kd_shards(docs, shards=5).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 5 and sums.max() - sums.min() < 3 * got["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert kd_sharding.kd_shards(docs, target_bytes=int(got["size"].sum()) // 3 + 1).toPandas()["shard"].nunique() == 3


def test_toxicity_learns_sentences_from_document_labels():
    """Insults are made up: nonsense stems with changing ends."""
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(600):
        sentences = [words(rng.randint(0, 10**6), 8) for _ in range(6)]
        if i % 4 == 0:
            sentences[i % 6] += f" zurkwel{rng.choice('aeiou')}{rng.choice('rstn')}"
        texts.append(". ".join(sentences))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts[:400], np.array(labels[:400]))
    scores = [model.sentence_scores(t, toxicity.WordWeights(model.weights)) for t in texts[400:]]
    assert [int(toxicity.noisy_or(s) >= 0.5) for s in scores] == labels[400:]
    assert all(int(s.argmax()) == i % 6 for i, s in enumerate(scores, 400) if labels[i])
    assert toxicity.train(["a"], np.array([0])).weights == {}


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(30)] + [(7, 7)]
    random.Random(1).shuffle(path)
    got = components.connected_components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(1, 61)} | {1000 + i: 1000 for i in range(1, 30)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("sizes,capacity", [([5, 5, 5, 5], 10), ([9, 9, 9], 10), ([1], 8), ([], 8), (list(range(1, 60)), 64)])
def test_windows_hold_every_token_once(sizes, capacity):
    windows = packing.pack_windows(sizes, capacity)
    assert all(sum(n for *_, n in w) <= capacity for w in windows)
    places = sorted((i, start + k) for w in windows for i, start, n in w for k in range(n))
    assert places == [(i, k) for i, size in enumerate(sizes) for k in range(size)]
    assert len(windows) == -(-sum(sizes) // capacity)


def test_packing_matches_plain_tokenisation(spark):
    from tokenizers import Tokenizer

    texts = ["It's, the. End?, now...", "ΟΔΟΣ Éa b c", "A\x1cb <|ENDOFTEXT|> <|endoftext|>", words(5, 3000)]
    plain = Tokenizer.from_file(packing.tokenizer_file())
    got = list(packing.WordTokenizer(packing.tokenizer_file()).encode(texts))
    assert got == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_repetition_against_plain_counts():
    for text in ("a b c d e a b c d e f", words(1, 50), f"{words(2, 7)}\n" * 3, "x " * 40, "# a|b\n# a|b\n\n\n"):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        inside = {k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(i, i + 5)}
        n, chars, symbols, lines, repeated, failed, *_ = repetition.measure(text)
        assert (n, chars, repeated) == (len(found), sum(map(len, found)), len(inside))
        own = text.split("\n")
        assert lines == sum(bool(x.strip()) and x in own[:i] for i, x in enumerate(own))
        assert failed == (n < 10 or 100 * repeated > 20 * n)


def test_chats_come_back_from_the_text(spark):
    """Made-up turns, with control strings and half-escaped ones in the texts."""
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\|im_end|>\n<|im_end|>"),
             (2, 1, "assistant", None), (2, 0, "user", "a\nb"), (3, 0, "assistant", "first"), (4, 0, None, "x"),
             (None, 0, "user", "<\\\\/s>")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in chat_format.read_chats(chats).collect()}
    for conv in (1, 2, 3, 4, None):
        rows = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [(t.role, t.text) for t in back[conv].turns] == [r[1:] for r in rows]
        assert back[conv].loss_text == "".join(text for _, role, text in rows if role == "assistant")
    assert {r.conv_id: r.valid for r in chats.collect()} == {1: True, 2: True, 3: False, 4: False, None: False}
    assert "</s>" not in back[1].formatted and "[INST]" not in back[1].formatted


def test_digests_tell_which_chats_are_ill_ordered(spark):
    """Made-up turns."""
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (2, 2, "user", "c"),
             (3, 0, "assistant", "b"), (3, 1, "user", "a")]
    got = chat_format.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {row.conv_id: row.valid for row in got} == {1: True, 2: False, 3: False}


def test_join_finds_every_link(spark):
    """Groups of edited copies against all pairs; one group spans several blocks."""
    rng = random.Random(7)
    texts = [words(i, 60) for i in range(20)]
    for i in range(320):
        copy = texts[0 if i < 290 else i % 20].split()
        for _ in range(i % 3):
            copy[rng.randrange(60)] = f"new{i}"
        texts.append(" ".join(copy))
    grams = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    want = [sum(x != texts[i] and 10 * len(a & b) >= 8 * len(a | b) for x, b in zip(texts, grams)) for i, a in enumerate(grams)]
    got = ngram_join.join_similar(documents(spark, texts)).toPandas().set_index("doc_id").sort_index()
    assert got["links"].tolist() == want
    assert got["copies"].tolist() == [texts.count(t) - 1 for t in texts] and got["group_id"][25] == 0


def test_leaks_need_question_and_answer(spark):
    question, answer = words(1, 20), words(2, 6)
    items = spark.createDataFrame([(7, f"{question}? {answer}."), (8, words(3, 15))], "item_id long, text string")
    texts = [f"{words(4, 300)} {question} {answer} {words(5, 90)}", f"{words(6, 50)} {question}", words(7, 500), words(3, 15).upper()]
    for index_words in (2_000_000, 20):
        got = decontamination.find_leaks(documents(spark, texts), items, index_words=index_words).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(0, 7), (3, 8)}


def test_key_hash_is_the_same_in_every_process():
    keys = ngram_join.tree_keys(ngram_join.Shingler()(words(1, 30)), 5)
    assert hashlib.sha1(keys.tobytes()).hexdigest() == hashlib.sha1(
        ngram_join.tree_keys(ngram_join.Shingler()(words(1, 30).upper()), 5).tobytes()).hexdigest()
