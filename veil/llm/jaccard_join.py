"""Exact Jaccard join of documents on their word n-grams, and the groups that its links make.

Three stages find all links without comparing all pairs.

* Parts. Each document's n-grams are dealt by hash into so many parts that the n-grams in which two similar sets differ
  can't touch them all. So similar sets agree on at least one part that isn't empty, and documents that agree on a part form
  clusters.
* Rare n-grams. Documents that have but a common passage in common can chain into a very large cluster. Such a cluster is
  divided by the n-grams that few documents hold, of which similar sets share at least one.
* Prefix tree. Within a cluster the sets are ordered by how many documents hold an n-gram and stored as a prefix tree.
  A walk through the tree counts the overlap with all documents at once, once for each shared prefix, and leaves a
  subtree when the n-grams that remain can't bring any document to the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.grouping import connected_components, sorted_groups, with_possible_matches
from veil.sources.store import new_run_dir, write_and_reread

MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, odd


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams. Words are runs without ASCII white space, A-Z lower-cased. A
    text of fewer words is one n-gram; a text without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        grams = mixed(grams + hashes[i : i + len(grams)])
    return np.unique(grams)


def size_bounds(percent: int) -> np.ndarray:
    """Classes of set sizes: class k has the sizes from bounds[k] to bounds[k+1] - 1. The sizes of two sets of similarity
    `percent` are of the same class or of neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


class Parts:
    """Keys that two sets of similarity `percent` or more share.

    Sets of sizes a and b that similar differ in at most (1-s)/(1+s) * (a+b) n-grams. Sizes are divided into classes so
    that the sizes of two similar sets are of the same class or of neighbouring ones; a set gives keys for its own class
    and the next. With a part more than n-grams can differ, some part is the same for certain. Larger sets need fewer
    parts: as the differing n-grams fall into parts by chance, UNTOUCHED parts are expected to stay the same, and the
    probability that none does is below exp(-UNTOUCHED), less than that of a hash collision in a large corpus.
    """

    SPARE = 4
    UNTOUCHED = 25

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = size_bounds(percent)
        self.parts_of: dict[int, tuple[int, int]] = {}

    def parts(self, size_class: int) -> tuple[int, int]:
        """The number of parts for a class of sizes, and how many of them may be empty."""
        if size_class not in self.parts_of:
            largest, smallest = int(self.bounds[size_class + 1]) - 1, int(self.bounds[max(0, size_class - 1)])
            differing = (100 - self.percent) * 2 * largest // (100 + self.percent)
            empty = (differing + 1) * math.exp(-smallest / (differing + 1))
            spare = self.SPARE + math.ceil(1.5 * empty + 2 * math.sqrt(empty))
            found = (differing + 1 + spare, spare) if differing else (1, 0)
            common = smallest * self.percent / 100
            for parts in range(max(1, differing // 20), found[0], max(1, differing // 200)):
                if parts * math.exp(-differing / parts) * (1 - math.exp(-common / parts)) >= self.UNTOUCHED:
                    found = (parts, parts)
                    break
            self.parts_of[size_class] = found
        return self.parts_of[size_class]

    def keys(self, grams: np.ndarray) -> np.ndarray:
        own = int(np.searchsorted(self.bounds, len(grams), side="right")) - 1
        return np.concatenate([self._of_class(grams, own), self._of_class(grams, own + 1)])

    def _of_class(self, grams: np.ndarray, size_class: int) -> np.ndarray:
        parts, spare = self.parts(size_class)
        spread = mixed(grams + MIX)
        part = (spread % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mixed(spread))
        keys = mixed(sums + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 32)))
        filled = np.bincount(part, minlength=parts) > 0
        return keys if parts - np.count_nonzero(filled) > spare else keys[filled]


class RareGrams:
    """Keys that two sets of similarity `percent` or more share: their rarest n-grams, each with a class of sizes.

    In any order of all n-grams, the first that two sets share is among the first (100 - percent) % of either, and one more.
    The order is by `counts`, how many documents hold an n-gram of a bucket, so it needs no exact counts.
    """

    BUCKETS = 1 << 20

    def __init__(self, percent: int, counts: Broadcast):
        self.percent, self.counts, self.bounds = percent, counts, size_bounds(percent)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        first = len(grams) - -(-self.percent * len(grams) // 100) + 1
        rarest = grams[np.lexsort((grams, self.counts.value[grams % np.uint64(self.BUCKETS)]))[:first]]
        own = int(np.searchsorted(self.bounds, len(grams), side="right")) - 1
        return np.concatenate([mixed(rarest + mixed(np.array([k], np.uint64))) for k in (own, own + 1)])


def gram_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents hold an n-gram of each bucket, as far as several in one task do; others count as rare."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(RareGrams.BUCKETS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                held[ngram_set(text, n) % np.uint64(RareGrams.BUCKETS)] += 1
        several = np.flatnonzero(held > 1)
        yield pd.DataFrame({"bucket": several, "held": held[several]})

    found = docs.select("text").mapInPandas(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held").alias("held"))
    found = found.toArrow()  # two arrays, where a million rows as Python objects would take some hundred MB
    counts = np.zeros(RareGrams.BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["held"].to_numpy()
    return counts


def measure_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles and a hash of the whole set for every document."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [ngram_set(text, n) for text in frame["text"]]
            whole = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets], "set_hash": whole})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, n_shingles long, set_hash long")


def shared_key_links(docs: DataFrame, n: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Links (doc_id, other) that connect all documents whose n-grams have a key in common.

    Within a batch, documents that share a key are tied to the first of them at once and only that one is sent on, so a
    key that very many documents share costs each task one row.
    """

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, found = [], []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                if len(grams := ngram_set(text, n)):
                    found.append(keys_of(grams))
                    ids.append(np.full(len(found[-1]), doc_id, np.int64))
            if not found:
                continue
            key, first = np.unique(np.concatenate(found), return_index=True)
            doc = np.concatenate(ids)
            inverse = np.searchsorted(key, np.concatenate(found))
            leader = doc[first][inverse]
            tied = np.unique(np.stack([leader, doc])[:, leader != doc], axis=1)
            # A tie is sent as a key of its own that both documents hold.
            own_key = mixed(mixed(tied[0].view(np.uint64)) + tied[1].view(np.uint64))
            yield pd.DataFrame(
                {
                    "key": np.concatenate([key, own_key, own_key]).view(np.int64),
                    "doc_id": np.concatenate([doc[first], tied[0], tied[1]]),
                }
            )

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, leader = None, None
        for frame in frames:
            if frame.empty:
                continue
            key, doc = frame["key"].to_numpy(), frame["doc_id"].to_numpy()
            starts = np.append(True, key[1:] != key[:-1])
            leaders = doc[np.flatnonzero(starts)[np.cumsum(starts) - 1]]
            if key[0] == last_key:
                leaders[key == last_key] = leader
            last_key, leader = key[-1], leaders[-1]
            pairs = np.unique(np.stack([doc, leaders])[:, doc != leaders], axis=1)
            yield pd.DataFrame({"doc_id": pairs[0], "other": pairs[1]})

    by_key = docs.select("doc_id", "text").mapInPandas(keys, "key long, doc_id long")
    return by_key.repartition("key").sortWithinPartitions("key").mapInPandas(links, "doc_id long, other long")


def tree_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links of this similarity lead to; a walk through the sets' prefix tree."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Global order: n-grams of most documents first, so that sets share long prefixes. Those of one document never
    # overlap and count in the sizes only.
    rank = np.empty(len(held_by), np.int64)
    rank[np.argsort(-held_by, kind="stable")] = np.arange(len(held_by))
    shared = held_by[gram] > 1
    gram, owner = rank[gram[shared]], owner[shared]
    by_gram = np.lexsort((owner, gram))
    holders = np.split(owner[by_gram], np.flatnonzero(np.diff(gram[by_gram])) + 1)  # n-gram -> the sets that hold it
    by_owner = np.lexsort((gram, owner))
    paths = np.split(gram[by_owner], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])

    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    common = [_common_prefix(paths[a], paths[b]) for a, b in zip(order, order[1:])] + [0]
    group = np.arange(len(sets))  # the first set that links lead to, as far as they are known
    stack = [(0, np.zeros(len(sets), np.int64))]  # depth in the tree and the overlap of that prefix with every set
    for i, next_common in zip(order, common):
        path = paths[i]
        depth, overlap = stack[-1]
        if next_common > depth:
            overlap = _extended(overlap, path[depth:next_common], holders)
            depth = next_common
            stack.append((depth, overlap))
        # Linked when 100 * overlap >= percent * (size + sizes - overlap). Sets of the same group needn't be compared.
        needed = percent * (sizes[i] + sizes)
        open_sets = np.flatnonzero((group != group[i]) & ((100 + percent) * (overlap + len(path) - depth) >= needed))
        if len(open_sets) > FEW:
            overlap = _extended(overlap, path[depth:], holders)[open_sets]
        else:
            rest = path[depth:]
            overlap = overlap[open_sets] + np.array([_overlap(rest, paths[j]) for j in open_sets.tolist()], np.int64)
        joined = np.unique(group[open_sets[(100 + percent) * overlap >= needed[open_sets]]])
        if len(joined):
            joined = np.append(joined, group[i])
            group[np.isin(group, joined)] = joined.min()
        while stack[-1][0] > next_common:
            stack.pop()
    return group


FEW = 12  # up to so many sets are compared one by one


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if not len(b):
        return 0
    return np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)


def _common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def _extended(overlap: np.ndarray, grams: np.ndarray, holders: list[np.ndarray]) -> np.ndarray:
    if not len(grams):
        return overlap
    return overlap + np.bincount(np.concatenate([holders[g] for g in grams.tolist()]), minlength=len(overlap))


#: Most n-grams of a group of documents that one task compares at once.
BLOCK_GRAMS = 800_000


def cluster_links(docs: DataFrame, clusters: DataFrame, n: int, percent: int, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """Links (doc_id, other) within the clusters (node, component, n_shingles).

    A cluster with more than `block_grams` n-grams is divided by size: similar sets have sizes of one class or of two
    neighbouring ones, so a document meets those of its class and of the classes beside it only. Where that is still too
    much, it is divided into blocks, and each pair of blocks is a group of its own. So groups stay small however many
    documents a cluster has.
    """
    size_class = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int")
    whole = clusters.groupBy("component").agg((F.sum("n_shingles") <= block_grams).alias("whole"))
    lines = F.when(F.col("whole"), F.array(F.lit(-1))).otherwise(F.array(size_class, size_class + 1))
    lined = clusters.join(whole, "component").select("node", "component", "n_shingles", F.explode(lines).alias("line"))
    blocks = lined.groupBy("component", "line").agg(F.ceil(F.sum("n_shingles") / block_grams).cast("int").alias("blocks"))
    keys = ["component", "line", "low", "high"]
    placed = (
        lined.join(blocks, ["component", "line"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"doc_id": F.col("node"), "low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
        .select("doc_id", *keys)
    )

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, keys):
            ids = group["doc_id"].to_numpy()
            if len(ids) > 1:
                roots = ids[tree_links([ngram_set(text, n) for text in group["text"]], percent)]
                yield pd.DataFrame({"doc_id": ids[roots != ids], "other": roots[roots != ids]})

    texts = with_possible_matches(docs.select("doc_id", "text"), clusters.select(F.col("node").alias("doc_id")))
    members = texts.join(placed, "doc_id")
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links, "doc_id long, other long")


def without_chains(docs: DataFrame, clusters: DataFrame, n: int, percent: int, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """The clusters (node, component, n_shingles), those with more than `block_grams` n-grams divided by rare n-grams.

    Documents that turn out to share no rare n-gram with another are left out, as they are similar to none.
    """
    folder = new_run_dir(docs.sparkSession, "jaccard")
    sizes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("grams")).filter(F.col("grams") > block_grams)
    large = write_and_reread(clusters.join(sizes.drop("grams"), "component", "left_semi").select("node", "n_shingles"), f"{folder}/large")
    if large.isEmpty():
        return clusters
    texts = with_possible_matches(docs.select("doc_id", "text"), large.select(F.col("node").alias("doc_id")))
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(texts, n))
    divided = connected_components(shared_key_links(texts, n, RareGrams(percent, counts).keys)).join(large, "node")
    rest = clusters.join(sizes, "component", "left_anti")
    return write_and_reread(rest.unionByName(divided), f"{folder}/divided")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document under links of Jaccard similarity `percent` or more over word n-grams.

    Returns a row per row of `docs`: doc_id, n_shingles (size of its set) and component_id (smallest doc_id that links
    lead to, its own included). A NULL or empty text, or one without words, has an empty set and links with nothing; a
    text of fewer than n words has one n-gram, all its words. `doc_id` is a key. An empty table gives no rows; further
    columns are left out.
    """
    folder = new_run_dir(docs.sparkSession, "jaccard")
    sets = write_and_reread(measure_sets(docs, n), f"{folder}/sets")
    same_set = (
        sets.filter("n_shingles > 0")
        .groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    first = write_and_reread(
        sets.join(same_set, ["set_hash", "n_shingles"], "left").select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")
        ),
        f"{folder}/first",
    )
    clusters = connected_components(shared_key_links(docs, n, Parts(percent).keys))
    distinct = first.filter("doc_id = first").select(F.col("doc_id").alias("node"), "n_shingles")
    clusters = write_and_reread(clusters.join(distinct, "node"), f"{folder}/clusters")
    clusters = without_chains(docs, clusters, n, percent)
    groups = connected_components(cluster_links(docs, clusters, n, percent))
    return first.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text."""
    counts = docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).count()
    repeated = counts.filter("count > 1").select("doc_id").distinct()
    repeated = write_and_reread(repeated, f"{new_run_dir(docs.sparkSession, 'jaccard')}/repeated")
    if repeated.isEmpty():
        return docs
    # Only the texts of repeated rows are compared and so shuffled.
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once)


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without those that are similar to a document of smaller doc_id, with all their columns.

    Documents without words are similar to none and stay. Of repeated rows with the same doc_id and text, one stays.
    """
    docs = without_repeated_rows(docs)
    groups = similar_documents(docs, n, percent).filter("doc_id <> component_id").select("doc_id")
    # Stored first, so the join knows how few they are and needn't shuffle the texts.
    return docs.join(write_and_reread(groups, f"{new_run_dir(docs.sparkSession, 'jaccard')}/copies"), "doc_id", "left_anti")


def document_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the whole documents table: 4 words, similarity 0.85."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), n=4, percent=85)
