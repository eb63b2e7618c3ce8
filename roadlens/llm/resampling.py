"""Draw documents so that they resemble a target collection.

Each document gets an importance weight from hashed words and word pairs: how much more often the
target uses their buckets than the corpus does. Gumbel noise on the weights turns the highest
scores into a weighted draw without replacement. The lowest score drawn is found by a distributed
quickselect: a few random keys split the candidates, exact counts tell which part holds it, and
only that part goes on. Then the winners alone are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrow_rows import with_text_columns
from roadlens.llm.tables import corpus_table
from roadlens.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Random keys that split the candidates in each round of the selection.
PIVOTS = 24
#: A-Z in lower case; what is neither an ASCII letter or digit nor beyond ASCII parts words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def word_features(text: str) -> tuple[int, np.ndarray]:
    """The number of words of ``text``, and the bucket hash of each word and each pair of neighbours."""
    words = text.encode().translate(_FOLDED).split()
    single = list(map(crc32, words))
    double = [crc32(b" " + word, before) for word, before in zip(words[1:], single)]
    return len(words), np.array(single + double, np.int64)


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found += np.bincount(word_features(text or "")[1] % buckets, minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more often the target has each bucket, with one feature added to each."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with n_words, n_features and weight in place of the text; the weight is the floored mean gain."""
    def add(texts: list[str]) -> list[pa.Array]:
        rows = []
        for text in texts:
            words, features = word_features(text)
            rows.append((words, len(features), int(gains[features % len(gains)].sum()) // max(len(features), 1)))
        return [pa.array(column, pa.int64()) for column in zip(*rows)]

    return with_text_columns(docs, "n_words long, n_features long, weight long", lambda: add)


def gumbel_noise(seed: int) -> Column:
    """1000 times a Gumbel variate that only the seed and doc_id decide."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32))).cast("long")


def _kth_key(keys: DataFrame, k: int, seed: int) -> tuple[int, int]:
    """The key (a, b) of place ``k`` (from 1) in ``keys`` by a and then b, both ascending."""
    key = F.struct("a", "b")
    as_key = lambda pair: F.struct(F.lit(pair[0]).cast("long").alias("a"), F.lit(pair[1]).cast("long").alias("b"))
    left = keys
    while True:
        pivots = sorted({(a, b) for a, b in left.orderBy(F.rand(seed)).limit(PIVOTS).collect()})
        # below each pivot, equal to it, and what remains is above
        counts = left.agg(*[F.count_if(test) for p in pivots for test in (key < as_key(p), key == as_key(p))]).first()
        low = high = None
        passed = 0
        for pivot, below, equal in zip(pivots, counts[::2], counts[1::2]):
            if below < k <= below + equal:
                return pivot
            if k <= below:
                high = pivot
                break
            low, passed = pivot, below + equal
        k -= passed
        left = left.where((key > as_key(low) if low else F.lit(True)) & (key < as_key(high) if high else F.lit(True)))
        seed += 1


def _ranked(winners: DataFrame) -> DataFrame:
    """``winners`` with their rank by score and doc_id: sorted in parts, each counted on from the parts before it."""
    placed = materialize(winners.orderBy("_a", "_b")).withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
    placed = placed.withColumn("_place", F.col("_place").bitwiseAND((1 << 33) - 1))
    sizes = sorted(placed.groupBy("_part").count().collect())  # one row per part
    before, offsets = 0, []
    for part, size in sizes:
        offsets.append((part, before))
        before += size
    offsets = winners.sparkSession.createDataFrame(offsets, "_part int, _before long")
    return placed.join(F.broadcast(offsets), "_part").withColumn("rank", F.col("_before") + F.col("_place") + 1)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``docs`` with n_words, n_features, weight, score and rank in place of the text.

    Of the N documents with at least ``min_words`` words, floor(percent N / 100) are drawn by the highest scores,
    ties by the smaller doc_id (a null id last). ``rank`` counts them from 1 and is null for the others. Repeated
    rows are drawn one by one. A null text has no words; a document without words has weight 0. An empty
    ``target`` makes frequent features of the corpus count less. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "rank")
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    # ascending keys: the highest score comes first
    scored = materialize(weighted(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)).withColumns(
        {"_a": -F.col("score"), "_b": F.coalesce("doc_id", F.lit((1 << 63) - 1))}))
    columns = [c for c in scored.columns if c not in ("_a", "_b")]
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    none = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, none)
    a, b = _kth_key(scored.where(long_enough).select(F.col("_a").alias("a"), F.col("_b").alias("b")), drawn, seed)
    wins = long_enough & ((F.col("_a") < a) | ((F.col("_a") == a) & (F.col("_b") <= b)))
    ranked = _ranked(scored.where(wins))
    # rows equal to the last one drawn may be too many
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(~wins).select(*columns, none))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their weight for the benchmark's domain, and the rank of those drawn."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return resample(docs, corpus_table(spark, base_dir, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
