"""Near-duplicate embeddings, found through an inverted multi-index.

The two halves of the vectors have codebooks of their own, and the pairs of codewords form a grid of cells. A vector
visits the cells in the order of their least possible distance, until none that is left could hold a vector within the
radius of the similarity threshold. Exact products then verify what it meets. The bound on the distance to a cell is
exact at `recall=1`; a smaller recall narrows the radius, visits fewer cells and may miss links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.grouping import connected_components, sorted_groups
from veil.sources.store import new_run_dir, write_and_reread


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(rows: np.ndarray, codewords: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Codewords by k-means."""
    words = rows[np.random.default_rng(seed).choice(len(rows), min(codewords, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = ((words**2).sum(axis=1) - 2 * rows @ words.T).argmin(axis=1)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, rows)
        count = np.bincount(nearest, minlength=len(words))
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return np.unique(words, axis=0)


class MultiIndex:
    """A grid of cells from one codebook for each half of the vectors."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.books = (first, second)
        self.spacing = [np.linalg.norm(b[:, None] - b[None], axis=2) for b in self.books]

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.books[0].shape[1]], rows[:, self.books[0].shape[1] :]

    def distances(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the nearest codeword, and the least squared distance from the row to any point of each
        codeword's region, as the plane between the two codewords gives it."""
        out = []
        for half, book, spacing in zip(self.halves(rows), self.books, self.spacing):
            squared = (book**2).sum(axis=1) - 2 * half @ book.T
            nearest = squared.argmin(axis=1)
            beyond = squared - squared[np.arange(len(rows)), nearest][:, None]
            gap = np.maximum(beyond, 0) / (2 * np.where(spacing > 0, spacing, 1)[nearest])
            out.append((nearest, gap**2))
        return out


def visits(first: np.ndarray, second: np.ndarray, radius: float) -> list[tuple[int, int]]:
    """Cells of the grid in the order of their distance, up to `radius` (all squared): a traversal of the two sorted
    lists of distances that stops at the first cell too far away."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    reach = np.searchsorted(second[b], radius - first[a[first[a] <= radius]], side="right")
    cells = [(first[i] + second[j], int(i), int(j)) for i, n in zip(a.tolist(), reach.tolist()) for j in b[:n].tolist()]
    return [(i, j) for _, i, j in sorted(cells)]


def fit_index(vectors: DataFrame, codewords: int, sample_rows: int) -> MultiIndex | None:
    """Codebooks from at most `sample_rows` vectors; every vector is indexed with them."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).select("embedding").limit(sample_rows).toPandas()
    if rows.empty:
        return None
    unit = unit_rows(rows["embedding"])
    middle = (unit.shape[1] + 1) // 2
    return MultiIndex(codebook(unit[:, :middle], codewords), codebook(unit[:, middle:], codewords))


def _members(linked: np.ndarray) -> np.ndarray:
    """The first row that links of a symmetric matrix lead to, for each row."""
    group = np.full(len(linked), -1)
    for i in range(len(linked)):
        if group[i] < 0:
            reached = np.zeros(len(linked), bool)
            reached[i], edge = True, np.array([i])
            while len(edge):
                found = linked[edge].any(axis=0) & ~reached
                reached |= found
                edge = np.flatnonzero(found)
            group[reached] = i
    return group


def link_vectors(
    vectors: DataFrame, threshold: float, recall: float = 1.0, codewords: int = 8, sample_rows: int = 20_000,
    block_rows: int = 1500,
) -> tuple[DataFrame, DataFrame]:
    """The number of links of each vector, and links that connect all linked vectors.

    A vector is stored in the row of the grid that its first half belongs to, and sent once to each later row of the
    grid that it has to visit, with the cells to visit there. Rows of the grid with more than `block_rows` vectors are
    divided into blocks that meet one another in pairs.
    """
    spark = vectors.sparkSession
    index = fit_index(vectors, codewords, sample_rows)
    counts_schema, links_schema = "vec_id long, links long", "node long, to long"
    if index is None:
        return spark.createDataFrame([], counts_schema), spark.createDataFrame([], links_schema)
    radius = recall * (2 - 2 * threshold) + 1e-9

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            (own_first, first), (own_second, second) = index.distances(unit_rows(frame["embedding"]))
            out = []
            for k, (vec_id, vector, label) in enumerate(frame.itertuples(index=False)):
                columns: dict[int, list[int]] = {int(own_first[k]): []}
                for i, j in visits(first[k], second[k], radius):
                    if i >= own_first[k]:
                        columns.setdefault(i, []).append(j)
                out += [(label, i, vec_id, vector, int(own_second[k]), i == own_first[k], c) for i, c in columns.items()]
            yield pd.DataFrame(out, columns=["label", "line", "vec_id", "embedding", "cell", "home", "visits"])

    placed = vectors.select("vec_id", "embedding", "label").mapInPandas(
        place, "label int, line int, vec_id long, embedding array<float>, cell int, home boolean, visits array<int>"
    )
    placed = write_and_reread(placed, f"{new_run_dir(spark, 'vectors')}/placed")
    blocks = placed.groupBy("label", "line").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    keys = ["label", "line", "low", "high"]
    met = (
        placed.join(blocks, ["label", "line"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
        .drop("partner", "blocks")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)  # a few rows take much work
        .sortWithinPartitions(*keys)
    )

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, keys):
            ids, home = group["vec_id"].to_numpy(), group["home"].to_numpy()
            if len(ids) < 2 or not home.any():
                continue
            unit = unit_rows(group["embedding"])
            block, cell = group["block"].to_numpy(), group["cell"].to_numpy()
            visited = np.zeros((len(ids), len(index.books[1])), bool)
            lengths = [len(v) for v in group["visits"]]
            visited[np.repeat(np.arange(len(ids)), lengths), np.concatenate(list(group["visits"])).astype(int)] = True
            # Each pair is compared once: at the home of one of the two, by a vector from an earlier line, or within
            # a line by both; of two blocks of a line, only where they meet.
            linked = (unit @ unit.T >= threshold) & (visited[:, cell] | visited[:, cell].T) & (home[:, None] | home[None])
            if group["low"].iloc[0] != group["high"].iloc[0]:
                linked &= block[:, None] != block[None]
            np.fill_diagonal(linked, False)
            first = _members(linked)
            yield pd.DataFrame({"vec_id": ids, "links": linked.sum(axis=1), "to": ids[first]})

    found = met.mapInPandas(verify, "vec_id long, links long, to long")
    found = write_and_reread(found.filter("links > 0"), f"{new_run_dir(spark, 'vectors')}/found")
    return found.groupBy("vec_id").agg(F.sum("links").alias("links")), found.select(F.col("vec_id").alias("node"), "to")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, **options) -> DataFrame:
    """Links between vectors of one label with cosine similarity `threshold` or more, and the groups they make.

    Returns a row per vector: vec_id, n_links (vectors linked directly), component_id (smallest vec_id that links lead
    to, its own included) and kept (whether it is that one). Vectors with a NULL label, and vectors that are NULL, zero
    or hold NULL or non-finite components, link with nothing. `vec_id` is a key, and usable vectors have one length.
    An empty table gives no rows; further columns are left out. `options`: see `link_vectors`.
    """
    counts, links = link_vectors(vectors.filter(F.col("label").isNotNull() & usable(F.col("embedding"))), threshold, **options)
    groups = connected_components(links)
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the whole embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
