"""Score documents for toxicity and name the sentences at fault.

Only documents are labelled, so the model is trained by multiple-instance learning: each
sentence has a probability, and a document is toxic unless all its sentences are clean
(noisy-or). The gradient of the document's label then falls on the sentences that
explain it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import corpus_table

#: A word, or one character that ends a sentence.
TOKEN = re.compile(r"\w+|[.!?\n]")
BREAKS = ".!?\n"
BREAK = re.compile(r"[.!?\n]")
PIECE = 5
LONGEST_CACHED = 40
SCHEMA = ("doc_id long, score double, predicted int, "
          "sentences array<struct<position:int,score:double,text:string>>")


def word_features(word: str) -> set[str]:
    """The whole word (marked) and its 5-character pieces, which inflected forms share."""
    return {"=" + word, *(word[i:i + PIECE] for i in range(len(word) - PIECE + 1))}


class WordWeights(dict):
    """The summed feature weights of each word; infinite for characters that end a sentence."""

    def __init__(self, weights: dict[str, float]):
        super().__init__(dict.fromkeys(BREAKS, np.inf))
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = float(sum(self.weights.get(f, 0.0) for f in word_features(word)))
        if len(word) <= LONGEST_CACHED:
            if len(self) > 1_000_000:
                self.clear()
                self.update(dict.fromkeys(BREAKS, np.inf))
            self[word] = value
        return value


@dataclass
class SentenceModel:
    """Logistic weights of features in a sentence, and the bias."""

    weights: dict[str, float]
    bias: float

    def sentence_scores(self, text: str, words: WordWeights) -> np.ndarray:
        tokens = TOKEN.findall(text.lower())
        value = np.fromiter(map(words.__getitem__, tokens), np.float64, len(tokens))
        ends = np.isinf(value)
        value[ends] = 0.0
        sums = np.bincount(np.cumsum(ends), value) if len(tokens) else np.zeros(1)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def noisy_or(scores: np.ndarray) -> float:
    """The probability that at least one sentence is toxic."""
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def _telling_features(texts: list[str], toxic: np.ndarray, most: int) -> dict[str, int]:
    """The features most associated with toxic documents, by the likelihood ratio of their counts."""
    def document_features(text: str) -> set[str]:
        return set().union(*map(word_features, set(TOKEN.findall(text.lower()))))

    in_toxic = Counter(f for text, label in zip(texts, toxic) if label for f in document_features(text))
    names = [f for f, k in in_toxic.items() if k >= 3]
    wanted = frozenset(names)  # features of clean documents alone are never counted
    in_clean = Counter(f for text, label in zip(texts, toxic) if not label for f in document_features(text) & wanted)
    n = np.array([(toxic == 0).sum(), toxic.sum()], float)
    seen = np.array([[in_clean[f], in_toxic[f]] for f in names], float).reshape(-1, 2)
    share = seen.sum(1) / n.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nansum(seen * np.log(seen / (n * share[:, None])), axis=1) + np.nansum(
            (n - seen) * np.log((n - seen) / (n * (1 - share[:, None]))), axis=1)
    gain[seen[:, 1] / n[1] <= seen[:, 0] / n[0]] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    # 8 is far beyond chance for one feature and holds for the many that are tried
    return {names[i]: k for k, i in enumerate(i for i in best if gain[i] > 8)}


def train(texts: list[str], toxic: np.ndarray, max_features: int = 2000, steps: int = 300,
          decay: float = 1e-4) -> SentenceModel:
    """Fit sentence weights to document labels by gradient steps (Adam) on the noisy-or likelihood.

    With labels of one kind only, or no telling feature, the model is the bias alone.
    """
    toxic = np.asarray(toxic)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic) or not (index := _telling_features(texts, toxic, max_features)):
        return SentenceModel({}, float(np.log(share / (1 - share))))
    rows, columns, owner, plain = [], [], [], np.zeros(len(texts))
    for number, text in enumerate(texts):
        for sentence in BREAK.split(text.lower()):
            found = [index[f] for w in TOKEN.findall(sentence) for f in word_features(w) if f in index]
            if found:
                rows += [len(owner)] * len(found)
                columns += found
                owner.append(number)
            else:
                plain[number] += 1  # sentences without features share the bias' probability
    rows, columns, owner = np.array(rows), np.array(columns), np.array(owner)
    theta = np.append(np.zeros(len(index)), -6.0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        p = sigmoid(np.bincount(rows, theta[columns], len(owner)) + theta[-1])
        p0 = sigmoid(theta[-1])
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)) + plain * np.log1p(-p0))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-12), -1.0)
        by_sentence = p * pull[owner]
        grad = np.append(np.bincount(columns, by_sentence[rows], len(index)), by_sentence.sum() + p0 * (plain * pull).sum())
        grad = grad / len(texts) - decay * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({f: float(theta[i]) for f, i in index.items()}, float(theta[-1]))


def _score(batches: Iterator[pd.DataFrame], model: SentenceModel) -> Iterator[pd.DataFrame]:
    words = WordWeights(model.weights)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            scores = model.sentence_scores(text or "", words)
            score = noisy_or(scores)
            faults = []
            if len(bad := np.flatnonzero(scores >= 0.5)):
                sentences = BREAK.split(text or "")
                faults = [{"position": int(i), "score": float(scores[i]), "text": sentences[i].strip()} for i in bad]
            rows.append((None if pd.isna(doc_id) else int(doc_id), score, int(score >= 0.5), faults))
        yield pd.DataFrame(rows, columns=["doc_id", "score", "predicted", "sentences"]).astype({"doc_id": object})


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """SCHEMA for every row of ``docs`` (doc_id, text); ``sentences`` are those of 0.5 or more.

    Whole texts are scored; a null text counts as empty and gets the bias' score. Null
    and repeated ids pass through.
    """
    return docs.select("doc_id", "text").mapInPandas(lambda batches: _score(batches, model), SCHEMA)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_training_rows: int = 8_000) -> SentenceModel:
    """Train on at most ``max_training_rows`` labelled documents outside the held-out fifth.

    Up to a quarter are toxic ones. They are taken in the order of the id's hash. An id
    with several labels counts as toxic if any says so; null labels are ignored.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("place", F.xxhash64("doc_id")))
    toxic = known.where("toxic = 1").orderBy("place", "doc_id").limit(max_training_rows // 4)
    clean = known.where("toxic = 0").orderBy("place", "doc_id").limit(max_training_rows - max_training_rows // 4)
    picked = toxic.union(clean).select("doc_id", "toxic")
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(picked), "doc_id")  # at most max_training_rows rows
              .groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).toPandas().sort_values("doc_id"))
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int))


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model trained on the labels outside the held-out fifth."""
    docs = corpus_table(spark, base_dir, "documents")
    model = train_on_labels(docs, corpus_table(spark, base_dir, "labels"))
    return score_documents(docs, model).withColumn("held_out", is_held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "score", "predicted", "sentences")
