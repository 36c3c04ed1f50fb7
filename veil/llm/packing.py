"""Packing tokenised documents into as few training sequences as possible.

Only the histogram of piece lengths, at most one number per token of a sequence, decides the packing. Patterns of two
or three lengths that fill a sequence are fitted to the histogram by non-negative least squares and used as often as
the rounded fit says; what remains is packed by best fit, longest first. The result is a short list of runs that says
where the n-th piece of each length goes, so every piece finds its place by its length and its number alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from veil.llm.byte_bpe import cached_bpe
from veil.sources.store import new_run_dir, write_and_reread

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0  # the id that ends each document
LONG_BLANK = 50_000
GRID = 32  # patterns of three pieces use multiples of a GRID-th of a sequence


def fill_patterns(length: int) -> np.ndarray:
    """Rows of three lengths that fill a sequence: every pair (third length 0), and triples on a grid."""
    pairs = [(a, length - a, 0) for a in range(1, length // 2 + 1)]
    step = max(1, length // GRID)
    triples = [
        (a, b, length - a - b)
        for a in range(step, length // 3 + 1, step)
        for b in range(a, (length - a) // 2 + 1, step)
    ]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def non_negative_fit(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns that bring their lengths closest to the histogram (least squares).

    Accelerated projected gradient; the matrix has at most three entries a column and is never built.
    """

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(patterns[:, k], x, len(histogram)) for k in range(3))
        out[0] = 0
        return out

    target = histogram.astype(float)
    target[0] = 0
    columns_per_length = used(np.ones(len(patterns))).max()
    step = 1 / (4 * max(1.0, columns_per_length))
    x = ahead = np.zeros(len(patterns))
    for k in range(rounds):
        error = used(ahead) - target
        error[0] = 0
        new = np.maximum(0, ahead - step * error[patterns].sum(axis=1))
        x, ahead = new, new + k / (k + 3) * (new - x)
    return x


def plan_packing(histogram: np.ndarray, length: int) -> pd.DataFrame:
    """Runs (piece_length, first_rank, count, first_sequence, offset) that place all pieces.

    `histogram[n]` is the number of pieces of n tokens. In a run, the pieces first_rank, first_rank + 1, ... of a
    length go to the sequences first_sequence, first_sequence + 1, ..., each at the same offset.
    """
    left = histogram.astype(np.int64).copy()
    placed = np.zeros(length + 1, np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(size: int, count: int, first_sequence: int, offset: int) -> None:
        runs.append((size, int(placed[size]), count, first_sequence, offset))
        placed[size] += count
        left[size] -= count

    patterns = fill_patterns(length)
    repeats = np.floor(non_negative_fit(patterns, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        sizes = [s for s in patterns[i].tolist() if s]
        times = min(int(repeats[i]), *(int(left[s]) // sizes.count(s) for s in sizes))
        if times > 0:
            offset = 0
            for size in sizes:
                place(size, times, sequences, offset)
                offset += size
            sequences += times

    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of open sequences (first, count)
    for size in range(length, 0, -1):
        while left[size]:
            free = next((s for s in range(size, length) if room.get(s)), None)
            if free is None:
                count = -(-int(left[size]) // (length // size))
                free, first, many = length, sequences, count
                sequences += count
            else:
                first, many = room[free].pop()
            count = min(many, int(left[size]))
            place(size, count, first, length - free)
            room.setdefault(free - size, []).append((first, count))
            if count < many:
                room.setdefault(free, []).append((first + count, many - count))
    return pd.DataFrame(runs, columns=["piece_length", "first_rank", "count", "first_sequence", "offset"])


@lru_cache(maxsize=2)
def _encoding(rank_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(rank_path), special_tokens=END_OF_TEXT
    )


def byte_bpe_ids(rank_path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; the vocabulary's special string is one id.

    The regular expression of the fast encoder runs out of stack on very long white space, so texts with such a run are
    split without one.
    """
    encoding = _encoding(rank_path)

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
            with open(rank_path, "rb") as ranks:
                bpe = cached_bpe(ranks.read(), tuple(END_OF_TEXT.items()))
            return np.frombuffer(next(bpe.encode([text])), "<u4")
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode


def cut_documents(docs: DataFrame, rank_path: str, length: int) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids_crc32 (unsigned, of the ids as
    little-endian 32-bit integers). Documents of up to `length` tokens, the separator included, are one piece; longer
    ones are cut into full pieces after a first one that takes the rest."""

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_bpe_ids(rank_path)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"].fillna("")):
                ids = np.append(encode(text), SEPARATOR).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, rank_path: str, length: int = 2048, bucket_rows: int = 2_000) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens; only longer documents are cut.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. The pieces of a sequence
    follow one another without gaps. A NULL or empty text is a document of the separator alone. Repeated rows are
    packed as often as they occur; an empty table gives no rows; further columns of `docs` aren't read.

    The pieces are written to the shared folder first, so no text is tokenised twice. Only their histogram of lengths
    comes to the driver. Pieces of one length are numbered in buckets of about `bucket_rows`, so a length that many
    pieces share is numbered by many tasks.
    """
    spark = docs.sparkSession
    pieces = write_and_reread(cut_documents(docs, rank_path, length), new_run_dir(spark, "packing"))
    histogram = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    runs = plan_packing(histogram, length).sort_values(["piece_length", "first_rank"])
    buckets = np.maximum(1, histogram // bucket_rows)

    buckets_of = F.element_at(F.array(*[F.lit(int(b)) for b in buckets]), F.col("length").cast("int") + 1)
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), buckets_of))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = (
        keyed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("bucket_first"))
    )
    in_bucket = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (
        keyed.withColumn("in_bucket", F.row_number().over(in_bucket) - 1)
        .join(first_rank, ["length", "bucket"])
        .withColumn("rank", F.col("bucket_first") + F.col("in_bucket"))
    )

    span = int(histogram.max()) + 1
    starts = (runs["piece_length"] * span + runs["first_rank"]).to_numpy(np.int64)
    first_rank_of, first_sequence, offset = (runs[c].to_numpy(np.int64) for c in ("first_rank", "first_sequence", "offset"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            run = np.searchsorted(starts, frame["length"] * span + frame["rank"], side="right") - 1
            frame["sequence_id"] = first_sequence[run] + frame["rank"] - first_rank_of[run]
            frame["offset"] = offset[run]
            yield frame.drop(columns="rank")

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*columns, "rank").mapInPandas(place, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole documents table packed into sequences of at most 2048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
