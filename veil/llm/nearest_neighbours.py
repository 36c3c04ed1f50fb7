"""Nearest neighbours by largest inner product, through a forest of hash prefixes.

Each tree gives every vector a string of bits, one for each random plane, and keeps the strings sorted. A query goes
down every tree to the longest prefixes that match its own string. Then all trees go up together, one bit at a time, and
meet more candidates, until a vector as near as the worst of the best k found so far would have been met with the wanted
probability. Queries whose neighbours are close stop early; if nothing is close, the search goes up to the roots, where
it has seen every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.llm.grouping import sorted_groups
from veil.llm.vector_dedup import usable

BITS = 24


class PrefixForest:
    """Sorted hash strings of one block of vectors, all of length 1."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
        self.order = np.argsort(strings := self._strings(vectors), axis=0, kind="stable").T
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1))

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """For each prefix length from 0 to BITS, tree and query: where the strings with that prefix begin and end."""
        strings = self._strings(queries)
        out = np.empty((BITS + 1, len(self.sorted), len(queries), 2), np.int64)
        for length in range(BITS + 1):
            first = strings >> (BITS - length) << (BITS - length)
            for tree, known in enumerate(self.sorted):
                out[length, tree, :, 0] = np.searchsorted(known, first[:, tree])
                out[length, tree, :, 1] = np.searchsorted(known, first[:, tree] + (1 << (BITS - length)))
        return out


def missed(similarity: float, length: int, trees: int) -> float:
    """The probability that no tree has a common prefix of this length for two vectors of this cosine similarity."""
    same_side = 1 - np.arccos(np.clip(similarity, -1, 1)) / np.pi
    return (1 - same_side**length) ** trees


def search_block(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: float, k: int,
    recall: float, trees: int,
) -> list[tuple[int, int, float]]:
    """The k best candidates found for each query: (query id, vector id, inner product).

    `longest` is the length of the longest vector of all. One more component brings all vectors to that length, which
    turns the largest inner product into the smallest angle.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    forest = PrefixForest(np.column_stack([scaled, rest]), trees)
    lengths = np.linalg.norm(queries, axis=1)
    ranges = forest.ranges(np.column_stack([queries / lengths[:, None], np.zeros(len(queries))]))
    met = (ranges[..., 1] - ranges[..., 0]).sum(axis=1)  # by prefix length and query
    found = []
    for q in range(len(queries)):
        unseen = ids != query_ids[q]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for length in range(int(np.flatnonzero(met[:, q] >= min(2 * k, met[0, q]))[-1]), -1, -1):
            fresh = np.zeros(len(ids), bool)
            for order, (first, last) in zip(forest.order, ranges[length, :, q].tolist()):
                fresh[order[first:last]] = True
            new = np.flatnonzero(fresh & unseen)
            unseen[new] = False
            best_ids = np.append(best_ids, ids[new])
            best = np.append(best, vectors[new] @ queries[q])
            if len(best) > k:
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
            if len(best) == k and missed(best[-1] / (longest * lengths[q]), length, trees) <= 1 - recall:
                break
        found += [(int(query_ids[q]), int(v), float(s)) for v, s in zip(best_ids, best)]
    return found


def nearest_by_product(
    queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = 0.97, trees: int = 32, block_rows: int = 12_000,
    block_queries: int = 1_000,
) -> DataFrame:
    """The k nearest `vectors` (vec_id, embedding) of each of the `queries`: query_id, rank, vec_id and score.

    Scores are inner products of the original vectors in double precision, largest first; ties go to the smaller vec_id.
    A query isn't its own neighbour. With fewer than k candidates, all are returned. Vectors and queries that are NULL,
    zero or hold NULL or non-finite components take no part. `vec_id` is a key, and usable vectors have one length. Empty
    tables give no rows; further columns are left out.

    Both sides are dealt into blocks of bounded size by hash, and every block of queries searches the forest of every
    block of vectors. `recall` is the share of the nearest that each search may expect to meet.
    """
    vectors, queries = (d.select("vec_id", "embedding").filter(usable(F.col("embedding"))) for d in (vectors, queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.sqrt(squares)).alias("longest")).first()
    n_queries = queries.count()
    vector_blocks, query_blocks = max(1, -(-size["rows"] // block_rows)), max(1, -(-n_queries // block_queries))
    longest = size["longest"]

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, is_query: bool) -> DataFrame:
        return side.withColumns(
            {
                own: F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)),
                other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))),
                "is_query": F.lit(is_query),
            }
        ).select("vec_id", "embedding", "block", "query_block", "is_query")

    both = dealt(vectors, "block", vector_blocks, "query_block", query_blocks, False).unionAll(
        dealt(queries, "query_block", query_blocks, "block", vector_blocks, True)
    )
    keys = ["block", "query_block"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, keys):
            rows = np.stack([np.asarray(v, np.float64) for v in group["embedding"]])
            asked, ids = group["is_query"].to_numpy(), group["vec_id"].to_numpy()
            if asked.any() and not asked.all():
                found = search_block(rows[~asked], ids[~asked], rows[asked], ids[asked], longest, k, recall, trees)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (
        both.repartition(vector_blocks * query_blocks, *keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(search, "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest vectors for the stated queries of the embeddings table, every vector whose vec_id is divisible by
    `every`, searched among all its rows."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_product(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
