"""Ranked lexical search of many queries at once, sharing the work on terms that queries have in common.

Queries such as test items share many terms. Sets of terms that several queries hold are found before the search. They form
a graph: a term is a leaf, every other node is the sum of earlier nodes, and a query is the sum of a few nodes. For a batch of
documents each node's partial scores are added up once, however many queries use it.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.sources.store import new_run_dir, write_and_reread

#: ASCII letters in lower case; bytes of other characters and digits stay; all else separates terms.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Partial scores held at once: nodes of the graph times documents of a batch.
CELLS = 4_000_000


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or b"").translate(FOLDED).split()


@dataclass(frozen=True)
class SharingPlan:
    """How the scores of a block of queries are added up. Nodes 0 to `terms` - 1 are the terms themselves."""

    terms: int
    sums: list[list[int]]  # the earlier nodes that each further node adds up
    query_nodes: list[list[int]]  # the nodes whose sum is a query's score; they share no term


def share_terms(queries: list[set[int]], terms: int) -> SharingPlan:
    """Find sets of terms that queries share.

    Terms that the same queries hold become one node first, however many they are. Then the pair of nodes that most queries
    hold becomes a node, over and over, until no two queries share a pair.
    """
    queries_of = defaultdict(list)
    for i, query in enumerate(queries):
        for term in query:
            queries_of[term].append(i)
    together = defaultdict(list)
    for term, held_by in sorted(queries_of.items()):
        together[tuple(held_by)].append(term)
    sums = [same for same in together.values() if len(same) > 1]
    node_of = {same[0]: node for node, same in enumerate(sums, terms)}
    held: list[set[int]] = [set() for _ in queries]
    holders = {}
    for held_by, same in together.items():
        node = node_of.get(same[0], same[0])
        holders[node] = set(held_by)
        for i in held_by:
            held[i].add(node)
    pairs: Counter = Counter()
    for nodes in held:
        pairs.update(combinations(sorted(nodes), 2))
    heap = [(-count, pair) for pair, count in pairs.items() if count > 1]
    heapq.heapify(heap)
    while heap:
        count, (a, b) = heapq.heappop(heap)
        if pairs[a, b] != -count:  # changed since; its present count has an entry of its own
            continue
        node = terms + len(sums)
        sums.append([a, b])
        holders[node] = set()
        touched = set()
        for i in holders[a] & holders[b]:
            held[i] -= {a, b}
            for other in held[i]:
                for gone in (a, b):
                    pair = (min(gone, other), max(gone, other))
                    pairs[pair] -= 1
                    touched.add(pair)
                pairs[other, node] += 1
                touched.add((other, node))
            held[i].add(node)
            holders[node].add(i)
            holders[a].discard(i)
            holders[b].discard(i)
        pairs[a, b] = 0
        for pair in touched:
            if pairs[pair] > 1:
                heapq.heappush(heap, (-pairs[pair], pair))
    return SharingPlan(terms, sums, [sorted(nodes) for nodes in held])


def partial_scores(plan: SharingPlan, leaves: np.ndarray) -> np.ndarray:
    """Scores of every query (rows) for every document (columns), from the scores of every term for every document."""
    nodes = np.empty((plan.terms + len(plan.sums), leaves.shape[1]), np.int64)
    nodes[: plan.terms] = leaves
    for node, parts in enumerate(plan.sums, plan.terms):
        nodes[parts].sum(axis=0, out=nodes[node])
    return np.stack([nodes[used].sum(axis=0) for used in plan.query_nodes])


def store_postings(docs: DataFrame, vocabulary: list[bytes], path: str) -> DataFrame:
    """Write a row per document: its length in terms, and which terms of the vocabulary it holds how often."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                terms = terms_of(text)
                found = {number[t]: c for t, c in Counter(terms).items() if t in number}
                numbers = np.fromiter(found.keys(), np.int32, len(found))
                counts = np.fromiter(found.values(), np.int32, len(found))
                rows.append((len(terms), numbers.tobytes(), counts.tobytes()))
            yield pd.DataFrame(rows, columns=["length", "terms", "counts"]).assign(doc_id=frame["doc_id"].to_numpy())

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return write_and_reread(texts.mapInPandas(count, "doc_id long, length long, terms binary, counts binary"), path)


def document_frequencies(postings: DataFrame) -> dict[int, int]:
    """The number of documents that hold each term of the vocabulary."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            held = np.bincount(np.frombuffer(b"".join(frame["terms"]), np.int32), minlength=len(total))
            held[: len(total)] += total
            total = held
        yield pd.DataFrame({"term": np.flatnonzero(total), "df": total[total > 0]})

    counts = postings.select("terms").mapInPandas(count, "term long, df long")
    return {r.term: r.df for r in counts.groupBy("term").agg(F.sum("df").alias("df")).collect()}


def best_documents(postings: DataFrame, plan: SharingPlan, weights: np.ndarray, docs: int, length: int, k: int) -> DataFrame:
    """(query, doc_id, score): each task's k best documents for every query of the plan."""
    batch = max(1, CELLS // (plan.terms + len(plan.sums) + 1))
    position = np.cumsum(weights >= 0) - 1  # of a term among those that the plan uses

    def scores(frame: pd.DataFrame) -> np.ndarray:
        held = frame["terms"].map(len).to_numpy(np.int64) // 4
        doc = np.repeat(np.arange(len(frame)), held)
        term = np.frombuffer(b"".join(frame["terms"]), np.int32)
        tf = np.frombuffer(b"".join(frame["counts"]), np.int32).astype(np.int64)
        damping = 50 + 50 * frame["length"].to_numpy(np.int64) * docs // length
        leaves = np.zeros((plan.terms, len(frame)), np.int64)
        used = weights[term] > 0  # also leaves out terms of other blocks
        doc, term, tf = doc[used], term[used], tf[used]
        leaves[position[term], doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * damping[doc]))
        return partial_scores(plan, leaves)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best_ids = np.zeros((len(plan.query_nodes), 0), np.int64)
        best = np.zeros((len(plan.query_nodes), 0), np.int64)
        for frame in frames:
            for first in range(0, len(frame), batch):
                part = frame.iloc[first : first + batch]
                ids = np.broadcast_to(part["doc_id"].to_numpy(np.int64), (len(best), len(part)))
                ids, found = np.hstack([best_ids, ids]), np.hstack([best, scores(part)])
                order = np.lexsort((ids, -found), axis=-1)[:, :k]
                best_ids, best = np.take_along_axis(ids, order, 1), np.take_along_axis(found, order, 1)
        query, column = np.nonzero(best)
        yield pd.DataFrame({"query": query, "doc_id": best_ids[query, column], "score": best[query, column]})

    return postings.filter("doc_id IS NOT NULL").mapInPandas(search, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, block_queries: int = 1000) -> DataFrame:
    """The k best documents for every query: (item_id, rank, doc_id, score), ranks from 1, ties to the smaller doc_id.

    `docs` has doc_id and text, `queries` item_id and text. A document's score adds up, over the distinct terms of the
    query that it holds, a term's weight, which falls with the number of documents that hold it, times a share that grows
    with its occurrences and falls with the document's length. All documents count and are scored. Documents that score 0
    aren't returned, so a query without terms, or whose terms occur nowhere, has no rows.

    The queries pass through the driver in blocks of `block_queries`, the documents never do. A NULL text has no terms.
    Documents without a doc_id count for the weights but can't be found; repeated rows each take a rank. Repeated item_ids
    are queries of their own. Further columns are left out.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical_search")
    items = [(r.item_id, set(terms_of(r.text))) for r in
             queries.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator()]
    vocabulary = sorted(set().union(*[terms for _, terms in items]))
    postings = store_postings(docs, vocabulary, f"{folder}/postings")
    total = postings.filter("length > 0").agg(F.count("*").alias("docs"), F.sum("length").alias("length")).first()
    schema = "block int, query long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    if total.docs:
        held_by = document_frequencies(postings)
        number = {term: i for i, term in enumerate(vocabulary)}
        for first in range(0, len(items), block_queries):
            block = [{number[t] for t in terms if number[t] in held_by} for _, terms in items[first : first + block_queries]]
            used = sorted(set().union(*block))
            weights = np.full(len(vocabulary), -1, np.int64)
            for term in used:
                weights[term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * held_by[term] + 1)))
            position = {term: i for i, term in enumerate(used)}
            plan = share_terms([{position[t] for t in query} for query in block], len(used))
            best = best_documents(postings, plan, weights, total.docs, total.length, k)
            found = found.unionByName(best.withColumn("block", F.lit(first)))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = (
        found.select((F.col("block") + F.col("query")).alias("query"), "doc_id", "score")
        .withColumn("rank", F.row_number().over(by_score))
        .filter(F.col("rank") <= k)
    )
    item_type = queries.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"query long, item_id {item_type}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best of all documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(docs, items)
