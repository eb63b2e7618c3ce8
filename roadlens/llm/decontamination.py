"""Find benchmark items inside training documents.

The test items form a BM25 inverted index. Every passage of every document is a query
against it; block-max bounds skip the items that cannot reach the threshold. What is
retrieved is then verified: the item's question and its answer must both be there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import corpus_table

WORD = re.compile(r"\w+")
SHINGLE = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
#: Words that are searched together; bounds the memory of a task.
CHUNK_WORDS = 200_000
SCHEMA = ("doc_id long, item_id long, passage_start long, score double, "
          "question_overlap double, answer_overlap double")


@dataclass
class Item:
    """A test item: the word n-grams of its question and of its answer."""

    item_id: int
    question: set[tuple[str, ...]]
    answer: set[tuple[str, ...]]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """The 5-word windows of ``words``, or all words as one window if they are fewer."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def split_item(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's question, and those of its answer: the last sentence."""
    sentences = [w for part in re.split(r"[.?!\n]+", text.lower()) if (w := WORD.findall(part))]
    if len(sentences) < 2:
        return (sentences or [[]])[0], []
    return [w for part in sentences[:-1] for w in part], sentences[-1]


@dataclass
class ItemIndex:
    """Postings by term, in items numbered by length so that a block's items are alike.

    Weights are BM25 scores over the item's score for itself: a passage with all terms of
    an item scores 1. Each term also has its highest weight per block and overall.
    """

    terms: dict[str, int]
    items: list[Item]
    starts: np.ndarray
    posted: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray
    term_max: np.ndarray
    longest: int


def build_index(item_ids: list[int], texts: list[str], doc_freq: dict[str, int], n_items: int,
                mean_words: float) -> ItemIndex | None:
    """Index items; document frequencies and mean length are those of all items."""
    parsed = [(i, *split_item(t), WORD.findall(t.lower())) for i, t in zip(item_ids, texts)]
    parsed = sorted((p for p in parsed if p[3]), key=lambda p: (len(p[3]), p[0]))
    if not parsed:
        return None
    terms: dict[str, int] = {}
    rows = []
    for number, (_, _, _, words) in enumerate(parsed):
        counts: dict[str, int] = {}
        for w in words:
            counts[w] = counts.get(w, 0) + 1
        norm = K1 * (1 - B + B * len(words) / mean_words)
        own = {w: math.log(1 + (n_items - doc_freq[w] + 0.5) / (doc_freq[w] + 0.5)) * k * (K1 + 1) / (k + norm)
               for w, k in counts.items()}
        total = sum(own.values())
        rows += [(terms.setdefault(w, len(terms)), number, s / total) for w, s in own.items()]
    rows.sort()
    term, posted, weights = (np.array(x) for x in zip(*rows))
    key = term * (len(parsed) // BLOCK_ITEMS + 1) + posted // BLOCK_ITEMS
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    starts = lambda t: np.searchsorted(t, np.arange(len(terms) + 1))
    return ItemIndex(
        terms, [Item(i, shingles(q), shingles(a)) for i, q, a, _ in parsed], starts(term), posted, weights,
        starts(term[first]), posted[first] // BLOCK_ITEMS, np.maximum.reduceat(weights, first),
        np.maximum.reduceat(weights, starts(term)[:-1]), len(parsed[-1][3]))


def _postings(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each posting of each of ``terms``: its place in the postings, and the term's place in ``terms``."""
    sizes = starts[terms + 1] - starts[terms]
    owner = np.repeat(np.arange(len(terms)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[terms][owner], owner


def retrieve(index: ItemIndex, passage: np.ndarray, term: np.ndarray, threshold: float) -> list[tuple[int, int, float]]:
    """(passage, item, score) of all pairs whose score reaches ``threshold``.

    ``passage`` and ``term`` are parallel arrays: the distinct terms of each passage.
    """
    bound = np.bincount(passage, index.term_max[term])
    keep = bound[passage] >= threshold
    passage, term = passage[keep], term[keep]
    if not len(passage):
        return []
    # blocks whose best weights add up to the threshold
    place, owner = _postings(index.block_starts, term)
    n_blocks = len(index.items) // BLOCK_ITEMS + 1
    pairs, inverse = np.unique(passage[owner] * n_blocks + index.blocks[place], return_inverse=True)
    open_pairs = pairs[np.bincount(inverse, index.block_max[place]) >= threshold]
    if not len(open_pairs):
        return []
    keep = np.isin(passage, open_pairs // n_blocks)
    passage, term = passage[keep], term[keep]
    place, owner = _postings(index.starts, term)
    item, query = index.posted[place], passage[owner]
    keep = np.isin(query * n_blocks + item // BLOCK_ITEMS, open_pairs)
    pairs, inverse = np.unique(query[keep] * len(index.items) + item[keep], return_inverse=True)
    scores = np.bincount(inverse, index.weights[place[keep]], len(pairs))
    good = np.flatnonzero(scores >= threshold)
    return [(int(pairs[i]) // len(index.items), int(pairs[i]) % len(index.items), float(scores[i])) for i in good]


def _overlap(wanted: set, words: list[str]) -> float:
    """The share of ``wanted`` n-grams that ``words`` contain; 1 if none is wanted."""
    if not wanted:
        return 1.0
    n = len(next(iter(wanted)))
    return len(wanted & {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}) / len(wanted)


def _search(docs: list[tuple[int | None, list[str]]], index: ItemIndex, threshold: float, overlap: float) -> list[tuple]:
    """Matches of some documents, the best passage per document and item."""
    step = index.longest
    owners, passages, terms, count = [], [], [], 0
    for number, (_, words) in enumerate(docs):
        ids = np.fromiter((index.terms.get(w, -1) for w in words), np.int64, len(words))
        # a passage is two steps long, so an item of up to one step lies whole in one of them
        last = max(1, -(-len(words) // step) - 1)
        place = np.arange(len(words)) // step
        known = ids >= 0
        for shift in (0, 1):
            of = place - shift
            inside = known & (of >= 0) & (of < last)
            passages.append(count + of[inside])
            terms.append(ids[inside])
        owners += [(number, k * step) for k in range(last)]
        count += last
    passage, term = np.concatenate(passages), np.concatenate(terms)
    pairs = np.unique(passage * len(index.terms) + term)
    best: dict[tuple[int, int], tuple] = {}
    for query, item, score in retrieve(index, pairs // len(index.terms), pairs % len(index.terms), threshold):
        number, start = owners[query]
        words = docs[number][1][start:start + 2 * step]
        found = index.items[item]
        question, answer = _overlap(found.question, words), _overlap(found.answer, words)
        if question >= overlap and answer >= overlap:
            row = (docs[number][0], found.item_id, start, score, question, answer)
            if (number, item) not in best or best[number, item][3] < score:
                best[number, item] = row
    return list(best.values())


def _search_batches(batches: Iterator[pd.DataFrame], index: ItemIndex, threshold: float,
                    overlap: float) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for batch in batches:
        rows, docs, held = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = WORD.findall((text or "").lower())
            docs.append((None if pd.isna(doc_id) else int(doc_id), words))
            held += len(words)
            if held >= CHUNK_WORDS:
                rows += _search(docs, index, threshold, overlap)
                docs, held = [], 0
        if docs:
            rows += _search(docs, index, threshold, overlap)
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": object, "item_id": object})


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
               index_words: int = 2_000_000) -> DataFrame:
    """Return SCHEMA: a row per document of ``docs`` (doc_id, text) and item of ``items`` (item_id, text) in it.

    An item counts as found when a passage reaches ``threshold`` of the item's BM25 score
    for itself, and holds at least ``overlap`` of the 5-word windows of its question and
    of its answer (the last sentence; fewer than five words are one window). Texts are
    compared by lower-case words. Null and empty texts match nothing; repeated rows are
    each reported. The index is built in slices of about ``index_words`` words, each
    searched in turn, so a slice always fits a task whatever the number of items.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("item_id is not null")
    spark = items.sparkSession
    words = items.select("item_id", F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), 0).alias("words"))
    totals = words.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words")).first()
    slices = max(1, math.ceil(totals.words / index_words))
    found = None
    for part in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part)
        local = own.toPandas()
        vocabulary = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
        if slices > 1:
            used = own.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), 0)).alias("word")).distinct()
            vocabulary = vocabulary.join(used, "word", "left_semi")
        frequency = dict(vocabulary.toPandas().itertuples(index=False, name=None))
        local_words = {w for t in local["text"] for w in WORD.findall(t.lower())}
        frequency |= {w: 1 for w in local_words if w not in frequency}  # words the two patterns cut apart differently
        index = build_index(local["item_id"].tolist(), local["text"].tolist(), frequency, totals.n,
                            max(1.0, totals.words / max(1, totals.n)))
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)
        rows = docs.select("doc_id", "text").mapInPandas(
            lambda batches, shared=shared: _search_batches(batches, shared.value, threshold, overlap), SCHEMA)
        found = rows if found is None else found.union(rows)
    return found if found is not None else spark.createDataFrame([], SCHEMA)


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
