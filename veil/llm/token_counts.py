"""Token counts of whole documents under a word vocabulary, without making the tokens.

Two finite-state machines do the work. One cuts the text into words (`splitting`, by a parallel prefix scan over
state maps). The other is compiled from the vocabulary's merge list while it is used: a deterministic transducer that
reads a word byte by byte and adds, at each transition, by how many tokens the count of the part read so far changes.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from veil.llm.byte_bpe import merge_pairs, tokenizer_file
from veil.llm.splitting import OTHER_SPACE, SPACE, code_point_classes, text_batches, word_splitter

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_PART = "\n"  # white space has no tokens and keeps the two sides of a special string apart
WORD_END = b"\xff"  # never occurs in UTF-8


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 characters stand for
    themselves, and the other bytes in order are the characters from U+0100."""
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def newer_lower_case() -> dict[str, str]:
    """Lower-case forms that the tokenizer library knows and Python's older version of Unicode doesn't."""
    every = [chr(c) for c in range(0x80, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    lower = normalizers.Lowercase().normalize_str("\n".join(every)).split("\n")
    return {a: b for a, b in zip(every, lower, strict=True) if a.lower() != b}


class CountingTransducer:
    """Counts the tokens that byte-pair merging leaves of a word.

    The last token of each part of a word from its start decides how the merging of a longer part ends: the token t
    closes a part if merging leaves t and the last token before t apart. A state holds, for each start of a token that
    may still grow, the bytes since then, the last token before it, and the count there against the present count.
    States are made when first reached; when there are too many, all are forgotten and made anew.
    """

    def __init__(self, merges: list[bytes], most_states: int = 300_000):
        self.ranks = {joined: rank for rank, joined in enumerate(merges)}
        self.most_states = most_states
        self.growing = {token[:i] for token in merges for i in range(1, len(token))}
        self.single = [bytes([b]) for b in range(256)]
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((b"", b"", 0),)
        self.states = [start]
        self.number = {start: 0}
        self.arcs: dict[int, tuple[int, int]] = {}
        self.apart.clear()

    def _symbols(self, token: bytes) -> list[bytes]:
        if token.endswith(WORD_END):
            return [self.single[b] for b in token[:-2]] + [token[-2:]]
        return [self.single[b] for b in token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves exactly these two tokens of their bytes."""
        if (known := self.apart.get((left, right))) is None:
            merged = merge_pairs(self._symbols(left) + self._symbols(right), self.ranks)
            known = self.apart[left, right] = merged == ([left, right] if left else [right])
        return known

    def _arc(self, state: int, byte: int, last: bool) -> tuple[int, int]:
        """The next state and the change of the count."""
        symbol = self.single[byte] + WORD_END if last else self.single[byte]
        grown = [(since + symbol, before, count) for since, before, count in self.states[state]]
        token, change = next(
            (since, count + 1)
            for since, before, count in grown
            if (since in self.ranks or since == symbol) and self._stay_apart(before, since)
        )
        if last:
            return 0, change
        active = tuple((s, b, c - change) for s, b, c in grown if s in self.growing) + ((b"", token, 0),)
        if (number := self.number.get(active)) is None:
            number = self.number[active] = len(self.states)
            self.states.append(active)
        return number, change

    def count(self, word: bytes) -> int:
        if len(self.states) > self.most_states:
            self._forget()
        state = total = 0
        arcs, end = self.arcs, len(word) - 1
        for i, byte in enumerate(word):
            key = state << 9 | (i == end) << 8 | byte
            if (arc := arcs.get(key)) is None:
                arc = arcs[key] = self._arc(state, byte, i == end)
            state = arc[0]
            total += arc[1]
        return total


class WordCounts(dict):
    """Token counts of words, computed on first use. It empties itself when full, so its memory is bounded."""

    def __init__(self, transducer: CountingTransducer, most: int = 400_000):
        super().__init__()
        self.transducer, self.most = transducer, most

    def __missing__(self, word: bytes) -> int:
        first = ord(word.decode("utf-8", "surrogatepass")[0])
        blank = code_point_classes()[first] in (SPACE, OTHER_SPACE)  # a piece is all white space or has none
        found = 0 if blank else self.transducer.count(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = found
        return found


class TokenCounter:
    """Counts tokens as the vocabulary's own library does: text is composed (NFC) and lower-cased, white space is
    dropped, and the vocabulary's special strings count as one token each where they occur in a text."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)
        byte_of = printable_bytes()

        def raw(token: str) -> bytes:
            word_end = token.endswith("</w>")
            return bytes(byte_of[c] for c in token.removesuffix("</w>")) + WORD_END * word_end

        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"]]
        self.counts = WordCounts(CountingTransducer([raw(a) + raw(b) for a, b in merges]))
        self.specials = [t["content"] for t in model["added_tokens"]]

    @staticmethod
    def _normal(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # each character by itself, so a final sigma gets no form of its own
        if not text.isascii():
            for upper, lower in newer_lower_case().items():
                text = text.replace(upper, lower)
        return text

    def count(self, texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        for first, last in text_batches(texts):
            batch = texts[first:last]
            for special in self.specials:
                for i, text in enumerate(batch):
                    if special in text:
                        parts = text.split(special)
                        out[first:last][i] += len(parts) - 1
                        batch[i] = END_OF_PART.join(parts)
            pieces, ends = word_splitter().split([self._normal(t) for t in batch])
            counts = np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces))
            counts[ends] = 0
            sums = np.concatenate([[0], np.cumsum(counts)])[ends]
            out[first:last] += np.diff(sums, prepend=0)
        return out


@lru_cache(maxsize=2)
def cached_counter(vocabulary: bytes) -> TokenCounter:
    """One counter per vocabulary and Python process, so its states serve all tasks that run there."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) of every document.

    A NULL text counts as empty: no bytes, no tokens. Repeated rows stay repeated; an empty table gives no rows;
    further columns are left out. No special tokens are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = cached_counter(shared.value)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"], "n_tokens": counter.count(texts)})

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", "text", n_bytes).mapInPandas(counts, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole documents table under the word vocabulary."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
