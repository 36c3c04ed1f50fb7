"""Phrases whose words occur together more often than their parts would suggest.

Only windows of the longest length are counted: one starts at every word, padded where the piece of text ends. The count of a
shorter phrase is the sum over all windows that begin with it, so one ROLLUP over the window's columns gives the counts of
all lengths, and of single words and whole languages too.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.sources.store import new_run_dir, write_and_reread

#: Bytes as they count for phrases: ASCII letters in lower case, signs that end a piece as dots, tabs as blanks.
FOLDED = bytes(46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Words that a task counts at once; the windows' words are numbered within such a lot.
LOT_BYTES = 6_000_000
#: Text whose windows one task adds up.
SHARE_BYTES = 2_000_000
#: A first word's windows are dealt by their second word to so many tasks.
SPREAD = 16


def lot_windows(texts: list[bytes], longest: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of some texts in byte order, the distinct windows over them, one a row, and the windows' counts.

    A window holds the numbers of its words; 0 is the end of a piece, and what follows it.
    """
    words = b".".join([*texts, b""]).translate(FOLDED).replace(b".", b" . ").split()
    names = sorted({*words, b"."} - {b"."})
    number = dict(zip(names, range(1, len(names) + 1)))
    number[b"."] = 0
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    length = len(words)
    del words
    ids = np.append(ids, np.zeros(longest, np.int64))
    columns = [ids[:length]]
    for i in range(1, longest):
        columns.append(np.where(columns[-1] > 0, ids[i : i + length], 0))
    windows = np.stack(columns, axis=1)[columns[0] > 0]
    bits = max(1, len(names).bit_length())
    if bits * longest < 64:
        packed = np.zeros(len(windows), np.int64)
        for column in windows.T:
            packed = packed << bits | column
        packed, counts = np.unique(packed, return_counts=True)
        shifts = np.arange(longest - 1, -1, -1) * bits
        windows = packed[:, None] >> shifts & (1 << bits) - 1
    else:
        windows, counts = np.unique(windows, axis=0, return_counts=True)
    return names, windows, counts


def count_windows(docs: DataFrame, longest: int, least: int, shares: int) -> DataFrame:
    """The counts of all windows: lang, w1 to w<longest> and n. Missing words are empty.

    Tasks send the windows of a lot sorted and packed, as text, because almost every window is rare. Windows that begin with
    the same two words meet in one task. There those below `least` are cut to the longest beginning that reaches it, which
    changes no sum over a beginning that does.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)

        def packed(lang: str, texts: list[bytes]) -> pd.DataFrame:
            names, windows, counts = lot_windows(texts, longest)
            code = np.array([0, *map(zlib.crc32, names)], np.int64)
            start = code[windows[:, 0]] + zlib.crc32(lang.encode())
            share = (start + (code[windows[:, 1]] % SPREAD if longest > 1 else 0) * 0x9E3779B1) % shares
            order = np.argsort(share, kind="stable")
            cuts = np.flatnonzero(np.diff(share[order], prepend=-1, append=-1))
            text = [b"", *names]
            rows = []
            for first, last in zip(cuts, cuts[1:]):
                part = order[first:last]
                lines = b"\n".join([b" ".join([text[i] for i in window if i]) for window in windows[part].tolist()])
                rows.append((int(share[part[0]]), lang, packer.compress(lines), counts[part].astype(np.int32).tobytes()))
            return pd.DataFrame(rows, columns=["share", "lang", "windows", "counts"])

        waiting: dict[str, list[bytes]] = {}
        size: Counter = Counter()
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                waiting.setdefault(lang, []).append(text)
                size[lang] += len(text)
                if size[lang] >= LOT_BYTES or len(size) > 1 and size.total() >= 3 * LOT_BYTES:
                    largest = max(size, key=size.get)
                    yield packed(largest, waiting.pop(largest))
                    del size[largest]
        for lang, texts in waiting.items():
            yield packed(lang, texts)

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        unpacker = zstandard.ZstdDecompressor()
        rows = []
        for lang, lots in frame.groupby("lang"):
            total: dict[bytes, int] = {}
            for lines, counts in zip(lots["windows"], lots["counts"]):
                for line, count in zip(unpacker.decompress(lines).split(b"\n"), np.frombuffer(counts, np.int32).tolist()):
                    total[line] = total.get(line, 0) + count
            begun: set[bytes] = set()  # beginnings of windows that stay as they are
            for words in range(longest, 1, -1):
                for line, n in [item for item in total.items() if item[0].count(b" ") == words - 1]:
                    start = line[: line.rindex(b" ")]
                    if n >= least or line in begun:
                        begun.add(start)
                    else:
                        del total[line]
                        total[start] = total.get(start, 0) + n
            rows += [(lang, *_padded(line, longest), n) for line, n in total.items()]
        return pd.DataFrame(rows, columns=["lang", *columns, "n"])

    columns = [f"w{i + 1}" for i in range(longest)]
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    lots = texts.mapInPandas(pack, "share int, lang string, windows binary, counts binary")
    words = ", ".join(f"{c} string" for c in columns)
    return lots.groupBy("share").applyInPandas(add_up, f"lang string, {words}, n long")


def _padded(line: bytes, longest: int) -> list[str]:
    words = line.decode("utf-8", "replace").split(" ")
    return words + [""] * (longest - len(words))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Counts of phrases of up to `longest` words: lang, words (their number, 0 for the whole language), phrase, f.

    Phrases of two and more words that occur less than `least` times are left out, single words may be.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows = write_and_reread(count_windows(docs, longest, least, size // SHARE_BYTES + 1), f"{folder}/windows")
    columns = [f"w{i + 1}" for i in range(longest)]
    # A set bit marks a column that is summed over.
    words = longest - F.bit_count("level")
    sums = (
        windows.rollup("lang", *columns)
        .agg(F.grouping_id().alias("level"), F.sum("n").alias("f"))
        .filter(f"level < {1 << longest}")
        .withColumn("words", words.cast("int"))
    )
    # A window that ended early is already counted at its own length.
    last = F.element_at(F.array(F.lit("-"), *columns), F.col("words") + 1)
    counts = sums.filter((last != "") & ((F.col("words") == 0) | (F.col("f") >= least)))
    phrase = F.array_join(F.slice(F.array(*columns), F.lit(1), F.col("words")), " ")
    return write_and_reread(counts.select("lang", "words", phrase.alias("phrase"), "f"), f"{folder}/counts")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, k: int = 2000) -> DataFrame:
    """The k best phrases of two to `longest` words for every language: lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at full stops, commas, semicolons, colons, exclamation and question marks and line ends, and
    pieces into words at blanks and tabs; A-Z are lower-cased. A phrase that occurs a >= `least` times is cut after each of
    its words. With l and r the counts of the two parts, a cut scores 1,000,000 * a * a / (l * r), rounded down, and the
    phrase scores what its worst cut does, the earliest among equals. n is the number of words in the language.

    A phrase is dropped if a longer one of `least` occurrences or more contains it and has `covered` percent of its
    occurrences or more. Languages rank by score and a, both falling, then by phrase in byte order. A NULL text is empty, a
    NULL lang is 'und'. Repeated rows count each time. Languages without phrases have no rows; further columns are left out.
    """
    counts = phrase_counts(docs, longest, least)
    split = F.split("phrase", " ")
    phrases = counts.filter("words > 1")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = cuts.select(
        "lang",
        "phrase",
        F.col("f").alias("a"),
        "cut",
        F.array_join(F.slice(split, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(split, F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("right"),
    )
    known = counts.filter("words > 0")
    left = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Decimals of 38 digits hold the products of counts up to some 10 ** 15.
    score = F.expr("CAST(1000000 * CAST(a AS DECIMAL(16, 0)) * a DIV (CAST(l AS DECIMAL(19, 0)) * r) AS BIGINT)")
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> "
        "transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    longer = (
        phrases.filter("words > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = worst.join(longer, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {covered} * a")
    by_score = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    languages = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    rank = F.col("rank").cast("long").alias("rank")
    return best.join(languages, "lang").select("lang", rank, "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the whole documents table."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
