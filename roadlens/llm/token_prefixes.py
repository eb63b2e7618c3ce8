"""Exact token counts of every prefix of a text, stored once and asked often.

A text is split into pieces as its byte-level BPE tokenizer does. Within a piece, dynamic
programming goes from prefix to prefix: the last token of a prefix is the one that the tokenizer
keeps apart from the last token of the shorter prefix before it. So one pass over a piece
gives the count at each of its characters, and a running sum gives it for the text. How many
tokens a text has, whether it fits a budget and where to cut it are then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrow_rows import with_text_columns
from roadlens.llm.tables import corpus_table

TOKENIZER_NAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Pieces whose counts a Python worker keeps before it starts afresh.
CACHED_PIECES = 1_000_000
#: Letters by whose ends tokens are looked up.
ENDING = 3
#: White space as the tokenizer has it; Python counts some control characters too.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE splits a text into pieces.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Characters outside these may be letters for one library and unknown to the other.
COMMON = re.compile(r"[\x00-\u024f\u0400-\u045f\u2010-\u2027]*")
#: White space before a word: its last character goes with the word, unless the text ends there.
SPACE_RUN = re.compile(rf"[{SPACE}]{{2,}}(?=[^{SPACE}])")


def byte_letters() -> dict[int, int]:
    """The letter that a byte-level vocabulary writes for each byte: the byte's own if it is visible, else one beyond them."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


class PrefixCounter:
    """Token counts of all prefixes of texts, for the byte-level BPE tokenizer in the file ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        if not isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) or self.tokenizer.normalizer:
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        # how long the tokens are that end in the same few letters, longest first
        lengths: dict[str, set[int]] = {}
        for token in vocabulary:
            lengths.setdefault(token[-ENDING:], set()).add(len(token))
        for ending, found in lengths.items():
            found.update(n for n in range(1, len(ending)) if ending[-n:] in vocabulary)
        self.vocabulary, self.lengths = vocabulary, {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.shorter = range(ENDING - 1, 0, -1)
        self.special = re.compile("|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")
        self.letters = byte_letters()
        self.follows = lru_cache(1 << 20)(self._follows)
        self.known: dict[str, bytes] = {}

    def _follows(self, before: str, token: str) -> bool:
        """Whether the tokenizer leaves ``token`` whole after the token ``before`` (empty: at a piece's start)."""
        return [t.value for t in self.tokenizer.model.tokenize(before + token)] == [t for t in (before, token) if t]

    def _learn(self, pieces: set[str]) -> None:
        """Find how the count changes with each character of ``pieces``, and keep it as 32-bit numbers.

        In order, a piece takes over what the one before it found for the letters that they share.
        """
        vocabulary, follows, lengths, shorter = self.vocabulary, self.follows, self.lengths, self.shorter
        before, last, counts = "", [""], [0]
        coded = sorted((piece.encode().decode("latin-1").translate(self.letters), piece) for piece in pieces)
        for letters, piece in coded:
            same = len(commonprefix((before, letters)))
            del last[same + 1:], counts[same + 1:]
            for end in range(same + 1, len(letters) + 1):
                for length in lengths.get(letters[end - ENDING if end > ENDING else 0:end], shorter):
                    if length <= end and (token := letters[end - length:end]) in vocabulary and follows(last[end - length], token):
                        last.append(token)
                        counts.append(counts[end - length] + 1)
                        break
            before, found = letters, counts
            if len(letters) > len(piece):
                found = [counts[i] for i in accumulate([len(c.encode()) for c in piece], initial=0)]
            if piece in ("'re", "'ve", "'ll"):  # without its last letter this is no contraction but two pieces
                found = [0, 1, 2, counts[3]]
            self.known[piece] = array("i", map(sub, found[1:], found)).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens."""
        if COMMON.fullmatch(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _steps(self, pieces: list[str]) -> bytes:
        """How the count changes with each character of ``pieces``."""
        known = self.known
        try:
            return b"".join([known[piece] for piece in pieces])
        except KeyError:
            self._learn(set(pieces).difference(known))
            return b"".join([known[piece] for piece in pieces])

    def _plain_counts(self, text: str, pieces: list[str]) -> np.ndarray:
        """The counts of all prefixes of a text without special tokens, made of ``pieces``."""
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(self._steps(pieces), np.int32), out=counts[1:])
        for run in SPACE_RUN.finditer(text):
            counts[run.end()] = counts[run.start()] + np.frombuffer(self._steps([run[0]]), np.int32).sum()
        return counts

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of text[:i] for each i from 0 to the text's length.

        The string of a special token is one token once it is complete, and ordinary text before.
        """
        parts, start, before = [], 0, 0
        for special in self.special.finditer(text):
            ordinary = text[start:special.end() - 1]
            part = self._plain_counts(ordinary, self._pieces(ordinary)) + before
            parts.append(part)
            before, start = int(part[special.start() - start]) + 1, special.end()
        parts.append(self._plain_counts(text[start:], self._pieces(text[start:])) + before)
        return np.concatenate(parts)

    def counts_of(self, texts: list[str]) -> list[np.ndarray]:
        """The same for many texts, whose pieces are learnt together."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        split = [self._pieces(text) for text in texts]
        self._learn(set().union(*split).difference(self.known))
        return [self.counts(text) if self.special.search(text) else self._plain_counts(text, pieces)
                for text, pieces in zip(texts, split)]


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """One per Python worker, so later tasks know the pieces of earlier ones."""
    return PrefixCounter(path)


def tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_prefix_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``prefix_tokens`` in place of the text: the token count of each prefix.

    Item i (from 0) belongs to the first i characters, so the array has one item more than the text has
    characters. A null text counts as empty; other columns stay, one called prefix_tokens is replaced.
    """
    def work():
        counter = prefix_counter(tokenizer)

        def add(texts: list[str]) -> list[pa.Array]:
            counts = counter.counts_of(texts)
            offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counts)))]

        return add

    return with_text_columns(docs, "prefix_tokens array<int>", work)


def token_count(prefix_tokens: str = "prefix_tokens", chars: Column | None = None) -> Column:
    """The number of tokens of the text, or of its first ``chars`` characters."""
    return F.element_at(prefix_tokens, -1) if chars is None else F.get(prefix_tokens, chars)


def fitting_chars(limit: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """The length of the longest prefix that has at most ``limit`` tokens."""
    fits = F.array_position(F.transform(F.reverse(prefix_tokens), lambda count: count <= limit), True)
    return F.size(prefix_tokens) - F.when(token_count(prefix_tokens) <= limit, 1).otherwise(fits).cast("int")


def counted_documents(spark: SparkSession, base_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The number of tokens of every document, and how much of it fits the limit."""
    docs = corpus_table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return with_prefix_tokens(docs, tokenizer_file()).select(
        "doc_id", "n_bytes", token_count().cast("long").alias("n_tokens"), (token_count() > limit).alias("over_limit"),
        fitting_chars(limit).alias("fitting_chars"))
