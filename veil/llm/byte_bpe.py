"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from veil.llm.splitting import space_joining_splitter, text_batches

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file, from `folder` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


NO_RANK = 1 << 40
DECODED_AT_ONCE = 1 << 16  # bytes


def merge_pairs(symbols: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Byte-pair merging: join the adjacent pair of lowest rank, the first of equals, until no pair has a rank.

    `ranks` holds the joined pairs. Sequences over 64 symbols use a heap, so a very long piece takes n log n steps.
    """
    if len(symbols) > 64:
        return _merge_long(symbols, ranks.get)
    rank_of = ranks.get
    pairs = [rank_of(a + b, NO_RANK) for a, b in zip(symbols, symbols[1:])]
    while pairs and (best := min(pairs)) < NO_RANK:
        i = pairs.index(best)
        joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = rank_of(symbols[i - 1] + joined, NO_RANK)
        if i < len(pairs):
            pairs[i] = rank_of(joined + symbols[i + 1], NO_RANK)
    return symbols


def _merge_long(symbols: list, rank_of) -> list:
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(r, i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank_of(a + b)) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != joined:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j], after[i] = joined, None, after[j]
        if after[j] < n:
            before[after[j]] = i
        for a in (before[i], i):
            if a >= 0 and after[a] < n and (r := rank_of(pair := symbols[a] + symbols[after[a]])) is not None:
                heapq.heappush(heap, (r, a, pair))
    return [s for s in symbols if s is not None]


class PieceIds(dict):
    """Token ids of pieces as packed little-endian 32-bit integers, merged on first use. It empties itself when
    full, so its memory is bounded."""

    def __init__(self, ranks: dict[bytes, int], most: int = 400_000):
        super().__init__()
        self.ranks, self.most = ranks, most
        self.single = [bytes([b]) for b in range(256)]

    def __missing__(self, piece: bytes) -> bytes:
        if (whole := self.ranks.get(piece)) is not None:
            ids = [whole]
        else:
            ids = [self.ranks[s] for s in merge_pairs([self.single[b] for b in piece], self.ranks)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= self.most:
            self.clear()
        self[piece] = packed
        return packed


class Encoded(NamedTuple):
    """A text's ids, and where each of its pieces begins, in bytes of the text and in ids. Both end with the total."""

    ids: bytes
    byte_at: np.ndarray
    id_at: np.ndarray


class ByteBpe:
    """Encoder and decoder for a vocabulary given as ranks of byte strings.

    `specials`: texts that become one id of their own wherever they occur.
    """

    def __init__(self, rank_file: bytes, specials: dict[str, int] | None = None):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
        self.pieces = PieceIds(self.ranks)
        self.specials = specials or {}
        self.bytes_of = {i: b for b, i in self.ranks.items()} | {i: s.encode() for s, i in self.specials.items()}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as packed little-endian 32-bit integers."""
        for first, last in text_batches(texts):
            batch = texts[first:last]
            if any(s in t for s in self.specials for t in batch):
                yield from (self._encode_with_specials(t) for t in batch)
            else:
                yield from self._encode_plain(batch)

    def _encode_plain(self, texts: list[str]) -> Iterator[bytes]:
        for first, end, _, ids in self._pieces(texts):
            yield b"".join(ids[first:end])

    def _pieces(self, texts: list[str]) -> Iterator[tuple[int, int, list[bytes], list[bytes]]]:
        """For each text, its range in the list of all pieces and in that of their ids."""
        pieces, ends = space_joining_splitter().split(texts)
        ids = list(map(self.pieces.__getitem__, pieces))
        first = 0
        for end in ends.tolist():
            yield first, end, pieces, ids
            first = end + 1

    def encode_with_offsets(self, texts: list[str]) -> Iterator[Encoded]:
        """The ids of each text with the offsets of its pieces, for decoding parts of it. Special strings are plain text."""
        for begin, stop in text_batches(texts):
            for first, end, pieces, ids in self._pieces(texts[begin:stop]):
                sizes = [np.fromiter(map(len, x[first:end]), np.int64, end - first) for x in (pieces, ids)]
                byte_at, id_at = (np.concatenate([[0], np.cumsum(n)]) for n in sizes)
                yield Encoded(b"".join(ids[first:end]), byte_at, id_at // 4)

    def _encode_with_specials(self, text: str) -> bytes:
        for special, i in self.specials.items():
            if special in text:
                between = np.array([i], "<u4").tobytes()
                return between.join(self._encode_with_specials(part) for part in text.split(special))
        return next(self._encode_plain([text]))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode_range(self, text: Encoded, start: int, end: int) -> bytes:
        """Bytes `start` to `end` of a text. Only the ids of the pieces that hold them are decoded."""
        end = min(end, int(text.byte_at[-1]))
        if start >= end:
            return b""
        first = int(np.searchsorted(text.byte_at, start, "right")) - 1
        last = int(np.searchsorted(text.byte_at, end))
        part = self.decode(text.ids[4 * text.id_at[first] : 4 * text.id_at[last]])
        return part[start - text.byte_at[first] : end - text.byte_at[first]]


@lru_cache(maxsize=2)
def cached_bpe(rank_file: bytes, specials: tuple[tuple[str, int], ...] = ()) -> ByteBpe:
    """One encoder per vocabulary and Python process, so its merged pieces serve all tasks that run there."""
    return ByteBpe(rank_file, dict(specials))


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, text_bytes (UTF-8) and ids (packed little-endian 32-bit integers) of every document.

    A NULL or empty text has no ids. Repeated rows stay repeated. Other columns of `docs` aren't read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = cached_bpe(vocabulary.value)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": list(bpe.encode(frame["text"].fillna("").tolist()))})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary")


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every document, decode its ids again range by range, and give the digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers), decoded_sha256 (of the
    decoded bytes), and round_trip: whether the decoded bytes are the text. A NULL text counts as empty and gives no
    tokens; repeated rows stay repeated; an empty table gives no rows; further columns are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(rank_file)

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = cached_bpe(vocabulary.value)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            rows = []
            for text, encoded in zip(texts, bpe.encode_with_offsets(texts)):
                decoded = hashlib.sha256()
                for start in range(0, int(encoded.byte_at[-1]), DECODED_AT_ONCE):
                    decoded.update(bpe.decode_range(encoded, start, start + DECODED_AT_ONCE))
                same = decoded.digest() == hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()
                rows.append((len(encoded.ids) // 4, hashlib.sha256(encoded.ids).hexdigest(), decoded.hexdigest(), same))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "round_trip"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
    return docs.select("doc_id", "text").mapInPandas(digests, schema)


def documents_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the whole documents table under the multilingual vocabulary."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_and_decode(docs, tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir))
