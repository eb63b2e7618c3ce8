"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into full sequences; what is left of each is packed with the
Karmarkar-Karp differencing method, which merges partial partitions so that the fullest
windows of one meet the emptiest of the other.
"""

from __future__ import annotations

import heapq
import itertools
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import corpus_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Rests that are packed together; more give less padding and longer merges.
PACK_ROWS = 512
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
#: Words whose ids a Python worker keeps before it starts afresh.
CACHED_WORDS = 1_000_000
#: Texts whose new words are encoded in one call.
ENCODED_TEXTS = 500


class WordTokenizer:
    """Token ids (little-endian 32-bit) of texts, for a tokenizer that never joins words.

    The vocabulary drops white space and works word by word, so a word's ids are the same
    in every text and each worker encodes it once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _words(text: str) -> list[bytes]:
        """Words between ASCII white space; A-Z in lower case, as the vocabulary does later anyway."""
        raw = text.encode("utf-8", "replace")
        return (raw if b"<|" in raw else raw.lower()).split()  # special tokens are told apart by case

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for first in range(0, len(texts), ENCODED_TEXTS):
            split = [self._words(text) for text in texts[first:first + ENCODED_TEXTS]]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            known = self.known
            new = set(itertools.chain.from_iterable(split)).difference(known)
            # a comma or full stop after a letter is always a token of its own
            marked = [w for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalpha()]
            new.difference_update(marked)
            new.update(w[:-1] for w in marked)
            new.update((b",", b"."))
            plain = list(new.difference(known))
            coded = self.tokenizer.encode_batch_fast([w.decode() for w in plain], add_special_tokens=False)
            known.update((w, array("I", c.ids).tobytes()) for w, c in zip(plain, coded))
            known.update((w, known[w[:-1]] + known[w[-1:]]) for w in marked)
            for words in split:
                yield b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split the indices of ``sizes`` into ``windows`` groups of near equal sums.

    Each size starts as a partition with one filled window. The two partitions with the
    largest imbalance are merged again and again, the fullest window of one with the
    emptiest of the other.
    """
    order = itertools.count()
    heap = [(-size, next(order), np.array([size], np.int64), [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    # a partition lists its non-empty windows, the fullest first
    while len(heap) > 1:
        (_, _, sums_a, bags_a), (_, _, sums_b, bags_b) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(bags_a) + len(bags_b) - windows)
        keep_a, keep_b = len(bags_a) - shared, len(bags_b) - shared
        if shared:
            # in full partitions the fullest of a meets the emptiest of b; empty windows come first
            sums = np.concatenate([sums_a[:keep_a], sums_b[:keep_b], sums_a[keep_a:] + sums_b[keep_b:][::-1]])
            bags = bags_a[:keep_a] + bags_b[:keep_b] + [x + y for x, y in zip(bags_a[keep_a:], bags_b[keep_b:][::-1])]
        else:
            sums, bags = np.concatenate([sums_a, sums_b]), bags_a + bags_b
        rank = np.argsort(-sums, kind="stable")
        sums, bags = sums[rank], [bags[i] for i in rank]
        low = 0
        if len(bags) == windows:
            low = int(sums[-1])
        heapq.heappush(heap, (low - int(sums[0]), next(order), sums, bags))
    return heap[0][3] if heap else []


def pack_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of near equal sums within ``capacity``, as slices (index, start, length).

    The window count rises until the windows can hold the sum. Where differencing still
    leaves a window above capacity, the excess is cut off and moved to windows with room.
    """
    windows = 1
    while sum(sizes) > windows * capacity:
        windows = max(windows + 1, sum(sizes) // capacity)
    packed, room, excess = [], [], []
    for group in differencing(sizes, windows):
        slices, left = [], capacity
        for i in group:
            fits = min(left, sizes[i])
            if fits:
                slices.append((i, 0, fits))
            if fits < sizes[i]:
                excess.append((i, fits, sizes[i] - fits))
            left -= fits
        packed.append(slices)
        room.append(left)
    emptiest = sorted(range(len(packed)), key=lambda w: -room[w])
    for i, start, length in excess:
        while length:
            if emptiest:
                window = emptiest[0]
            else:  # fewer pieces than windows: open another
                window = len(packed)
                packed.append([])
                room.append(capacity)
                emptiest.append(window)
            fits = min(room[window], length)
            if fits:
                packed[window].append((i, start, fits))
                room[window] -= fits
                start, length = start + fits, length - fits
            if not room[window]:
                emptiest.pop(0)
    return packed


def _pack(batches: Iterator[pd.DataFrame], tokenizer_path: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    tokenizer = word_tokenizer(tokenizer_path)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    end = np.array([end_id], "<u4").tobytes()
    # ids of a task's sequences start at its own place, so a repeated task gives the same ids
    sequence = itertools.count(TaskContext.get().partitionId() << 36)
    rests: list[tuple] = []

    def packed() -> list[tuple]:
        rows = []
        for window in pack_windows([len(ids) // 4 for _, _, ids, _ in rests], capacity):
            number, offset = next(sequence), 0
            for i, cut, length in window:
                doc_id, start, ids, tokens = rests[i]
                rows.append((doc_id, start + cut, length, zlib.crc32(ids[4 * cut:4 * (cut + length)]), tokens,
                             number, offset))
                offset += length
        rests.clear()
        return rows

    rows: list[tuple] = []
    for batch in batches:
        coded = tokenizer.encode([text or "" for text in batch["text"]])
        for doc_id, ids in zip(batch["doc_id"], coded):
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            ids += end
            tokens = len(ids) // 4
            for start in range(0, tokens, capacity):
                piece = ids[4 * start:4 * (start + capacity)]
                if len(piece) == 4 * capacity:
                    rows.append((doc_id, start, capacity, zlib.crc32(piece), tokens, next(sequence), 0))
                else:
                    rests.append((doc_id, start, piece, tokens))
            if len(rests) >= PACK_ROWS:
                rows += packed()
        if len(rows) > 10_000:
            yield pd.DataFrame(rows, columns=names, dtype=object)
            rows = []
    rows += packed()
    if rows:
        yield pd.DataFrame(rows, columns=names, dtype=object)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Return a row per piece of every document of ``docs`` (doc_id, text): SCHEMA.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's.
    Repeated rows and null ids are packed like others; an empty table gives no rows.
    """
    return docs.select("doc_id", F.col("text")).mapInPandas(
        lambda batches: _pack(batches, tokenizer_path, capacity, end_id), SCHEMA)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, base_dir, "documents"), tokenizer_file())
