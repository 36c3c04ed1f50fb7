"""A quality classifier trained without labelled documents.

Overlapping heuristics vote on each document: junk, good, or no opinion. Expectation-maximisation over the counts of all
vote patterns estimates how far each heuristic can be trusted, and so how likely each pattern means junk. A linear scorer
over hashed features of the text then learns these likelihoods and decides on every document.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JUNK, GOOD, NO_OPINION = 0, 1, 2

# Measures of a text and where a heuristic calls it junk (at least) or good (at most); between them it has no opinion.
HEURISTICS = {
    "same_word_again": (0.10, 0.02),  # share of words that repeat the word before, beyond the first two
    "commonest_word": (0.30, 0.15),  # share of the commonest word beyond the first eight
    "repeated_words": (0.80, 0.60),  # share of words that occurred before
    "signs": (0.08, 0.04),  # share of characters that are neither letters, digits nor white space, beyond twelve
    "words_with_signs": (0.50, 0.25),  # share of words with two signs or more at their end, or of signs alone
    "sign_runs": (0.02, 0.005),  # share of characters that repeat a sign
}
# Each heuristic looks for one kind of junk. So it calls few good documents junk, and passes many junk documents.
FALSE_ALARMS = 0.003  # share of good documents that it calls junk, at most
LEAST_CAUGHT, LEAST_PASSED = 0.2, 0.5  # weights of its junk and good votes for junk documents, at least
BUCKETS = 512
GRADES = 20


def measure(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' measures of a text with words, and its hashed features.

    Features are shares of pairs of neighbouring character classes and the grades of the measures, each in a bucket.
    """
    words = text.split()
    n = len(words)
    counts = Counter(words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    # Letters are one class, digits another; ASCII signs are classes of their own.
    classes = np.where(points < 128, ASCII_CLASSES[np.minimum(points, 127)], 1)
    is_sign = classes > 3
    again = is_sign[1:] & (points[1:] == points[:-1])
    measures = np.array(
        [
            max(0, sum(map(str.__eq__, words, itertools.islice(words, 1, None))) - 2) / n,
            max(0, counts.most_common(1)[0][1] - 8) / n,
            (n - len(counts)) / n if n >= 20 else 0,
            max(0, np.count_nonzero(is_sign) - 12) / len(points),
            sum(not (w[-1].isalnum() or w[-2:-1].isalnum()) for w in words) / (n + 10),
            max(0, np.count_nonzero(again) - 2) / len(points),
        ]
    )
    pairs = (classes[1:] * 131 + classes[:-1]) % (BUCKETS - len(HEURISTICS) * GRADES)
    features = np.bincount(pairs, minlength=BUCKETS) / (len(pairs) + 200)  # short texts say little
    grades = np.minimum((np.sqrt(measures) * GRADES).astype(int), GRADES - 1)
    features[BUCKETS - (np.arange(len(grades)) + 1) * GRADES + grades] = 1
    return measures, features


ASCII_CLASSES = np.array([1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 if chr(c).isspace() else c for c in range(128)])


def votes(measures: np.ndarray) -> np.ndarray:
    junk, good = np.array(list(HEURISTICS.values())).T
    return np.where(measures >= junk, JUNK, np.where(measures <= good, GOOD, NO_OPINION))


def junk_likelihoods(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern means junk, by expectation-maximisation.

    Each heuristic has its own probabilities of the three votes for junk and for good documents, and votes by itself
    given the class. The first guess is that any junk vote is right. The bounds above keep rare kinds of junk, which few
    heuristics object to, from being taken for good documents.
    """
    junk = np.where((patterns == JUNK).any(axis=1), 0.9, 0.02)
    cast = np.stack([patterns == v for v in (JUNK, GOOD, NO_OPINION)], axis=2)  # pattern, heuristic, vote
    for _ in range(rounds):
        log = []
        for is_junk, weight in ((True, counts * junk), (False, counts * (1 - junk))):
            share = (np.einsum("p,phv->hv", weight, cast) + 0.5) / (weight.sum() + 1.5)
            if is_junk:
                share[:, JUNK] = np.maximum(share[:, JUNK], LEAST_CAUGHT)
                share[:, GOOD] = np.maximum(share[:, GOOD], LEAST_PASSED)
            else:
                share[:, JUNK] = np.minimum(share[:, JUNK], FALSE_ALARMS)
            log.append(np.einsum("phv,hv->p", cast, np.log(share)) + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        junk = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return junk


def train_scorer(features: np.ndarray, junk: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for soft labels; the last one is the constant. Accelerated gradient descent."""
    rows = np.column_stack([features, np.ones(len(features))])
    scale = np.sqrt((rows**2).mean(axis=0)) + 1e-3
    rows /= scale
    step = 4 / np.linalg.norm(rows.T @ rows / len(rows), 2)
    weights = ahead = np.zeros(rows.shape[1])
    for k in range(rounds):
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - junk) / len(rows) + decay * ahead
        new = ahead - step * slope
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights / scale


def is_blank(text: str | None) -> bool:
    return not text or text.isspace()


NOT_BLANK = r"[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"  # finds what is_blank doesn't reject


def fit_scorer(docs: DataFrame, sample_rows: int = 4_000) -> np.ndarray | None:
    """Weights of the scorer. All documents vote; the scorer is fitted on at most `sample_rows` of them. None without
    any text to learn from."""

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cast = ["".join(map(str, votes(measure(t)[0]))) for t in frame["text"] if not is_blank(t)]
            yield pd.DataFrame({"votes": pd.Series(cast, dtype=object)})

    patterns = docs.select("text").mapInPandas(vote, "votes string").groupBy("votes").count().toPandas()
    if patterns.empty:
        return None
    cast = np.array([list(map(int, v)) for v in patterns["votes"]])
    likelihood = dict(zip(patterns["votes"], junk_likelihoods(cast, patterns["count"].to_numpy(float))))

    def learn_from(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            measured = [measure(t) for t in frame["text"] if not is_blank(t)]
            junk = [likelihood["".join(map(str, votes(m)))] for m, _ in measured]
            features = pd.Series([f.astype("<f4").tobytes() for _, f in measured], dtype=object)
            yield pd.DataFrame({"features": features, "junk": np.array(junk, float)})

    # The order is a hash, so the sample is the same in every run; its features come to the driver, not its texts. Blank
    # texts teach nothing and take no place in it.
    docs = docs.filter(F.col("text").rlike(NOT_BLANK))
    first = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(first.distinct()), "doc_id", "left_semi")
    rows = sample.select("text").mapInPandas(learn_from, "features binary, junk double").toPandas()
    features = np.frombuffer(b"".join(rows["features"]), "<f4").reshape(-1, BUCKETS)
    return train_scorer(features, rows["junk"].to_numpy()) if len(rows) else None


def junk_score(text: Column, weights: np.ndarray | None) -> Column:
    """The probability that a text is junk; 1 for a NULL or empty text and one without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [np.inf if is_blank(t) else measure(t)[1] @ weights[:-1] + weights[-1] for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))

    return F.lit(1.0) if weights is None else score(text)


def score_documents(docs: DataFrame, reject_from: float = 0.5) -> DataFrame:
    """doc_id, junk_score (0 to 1) and kept for every document.

    Documents with a score of `reject_from` or more are rejected, among them NULL and empty texts. Repeated rows stay
    repeated; an empty table gives no rows; further columns are left out.
    """
    scored = docs.select("doc_id", junk_score(F.col("text"), fit_scorer(docs)).alias("junk_score"))
    return scored.withColumn("kept", F.col("junk_score") < reject_from)


def keep_good_documents(docs: DataFrame, reject_from: float = 0.5) -> DataFrame:
    """The rows of `docs` that `score_documents` keeps, with all their columns."""
    return docs.filter(junk_score(F.col("text"), fit_scorer(docs)) < reject_from)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
