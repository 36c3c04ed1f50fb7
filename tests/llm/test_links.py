"""Similarity links, groups and neighbours against brute force on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from veil.llm import grouping, jaccard_join, nearest_neighbours, vector_dedup


def _groups(items: list, linked) -> dict:
    group = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "two words", 4: "Two  words", 5: "two word"}
    for base in range(12):  # copies of a text with more and more words changed
        text = rng.choices(words, k=rng.choice([5, 30, 120, 300]))
        for copy in range(12):
            for _ in range(copy % 4):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows[len(rows)] = " ".join(text)
    return rows


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_are_those_of_all_pairs(spark, texts, n, percent):
    sets = {i: set(jaccard_join.ngram_set(t, n).tolist()) for i, t in texts.items()}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both and 100 * both >= percent * len(sets[a] | sets[b])

    want = _groups(list(texts), linked)
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, component int")
    got = jaccard_join.similar_documents(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), g) for i, g in want.items()}
    kept = jaccard_join.keep_one_of_each_group(docs, n, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in want.items() if g == i}


def test_counts_of_very_many_ngrams_take_little_memory(spark):
    text = " ".join(map(str, range(200_000)))
    docs = spark.createDataFrame([(text,), (text,)], "text string").coalesce(1)
    tracemalloc.start()
    counts = jaccard_join.gram_counts(docs, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    held = np.bincount((jaccard_join.ngram_set(text, 4) % np.uint64(len(counts))).astype(int), minlength=len(counts)) > 0
    assert (counts[held] == 2).all() and not counts[~held].any()
    assert most < 4 * counts.nbytes


def test_divided_clusters_keep_all_links(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sizes = [(i, 0, len(jaccard_join.ngram_set(t, 4))) for i, t in texts.items() if t and t.strip()]
    clusters = spark.createDataFrame(sizes, "node long, component long, n_shingles long")

    def groups(block_grams):
        links = jaccard_join.cluster_links(docs, clusters, 4, 85, block_grams)
        return {tuple(r) for r in jaccard_join.connected_components(links).collect()}

    assert groups(1_000) == groups(10**9)


def test_a_common_passage_alone_makes_no_cluster(spark, texts):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    rows = [(1000 + i, " ".join(passage + [f"x{rng.random()}" for _ in range(60)])) for i in range(40)]
    docs = spark.createDataFrame([*texts.items(), *rows], "doc_id long, text string")
    sizes = [(r.doc_id, 0, len(jaccard_join.ngram_set(r.text, 4))) for r in docs.collect() if r.text and r.text.strip()]
    clusters = spark.createDataFrame(sizes, "node long, component long, n_shingles long")
    divided = jaccard_join.without_chains(docs, clusters, 4, 85, block_grams=1000)
    assert divided.filter("node >= 1000").count() == 0
    # All links between similar documents stay.
    groups = [
        {tuple(r) for r in jaccard_join.connected_components(jaccard_join.cluster_links(docs, c, 4, 85)).collect()}
        for c in (clusters, divided)
    ]
    assert groups[0] == groups[1] and len(groups[0]) > 50


def test_bitmaps_lose_no_match_and_drop_most_others(spark):
    rows = spark.range(40_000).selectExpr("id AS doc_id", "'x' AS text")
    ids = spark.range(0, 80_000, 400).selectExpr("id AS doc_id")
    kept = {r.doc_id for r in grouping.with_possible_matches(rows, ids).collect()}
    assert set(range(0, 40_000, 400)) <= kept and len(kept) < 5_000
    assert grouping.with_possible_matches(rows, ids, most_bits=1 << 15).columns == rows.columns
    assert grouping.with_possible_matches(rows, ids.limit(0)).count() == 0


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(vectors).count() == 0
    assert nearest_neighbours.nearest_by_product(vectors, vectors).count() == 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    near = [c + rng.normal(0, s, 16) for c in rng.normal(0, 1, (12, 16)) for s in (0, 0, 0.05, 0.1, 0.14, 0.2)]
    rows = [(i, [float(np.float32(x)) for x in v * (1 + i % 3)], i // 24) for i, v in enumerate(near)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return rows + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200 + i, rows[0][1], None) for i in range(2)]


def test_vector_links_are_those_of_all_pairs(spark, vectors):
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors[:72]}
    label = {i: l for i, _, l in vectors}
    linked = lambda a, b: label[a] == label[b] and usable[a] @ usable[b] >= 0.98
    want = {i: (0, i) for i, _, _ in vectors}
    groups = _groups(list(usable), linked)
    want |= {i: (sum(linked(i, j) for j in usable if j != i), groups[i]) for i in usable}
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    for options in ({}, {"block_rows": 7, "codewords": 4}):
        got = vector_dedup.near_duplicate_vectors(df, **options).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_neighbours_are_nearly_those_of_all_pairs(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    rows = {i: np.array(v, float) for i, v, _ in vectors if i < 72 or i >= 200}
    got: dict[int, list] = {}
    found = nearest_neighbours.nearest_by_product(df.filter("vec_id % 9 = 0"), df, k=5, block_rows=30, block_queries=3)
    for r in found.orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(rows[r.query_id] @ rows[r.vec_id]), rel=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {i for i in rows if i % 9 == 0}
    best = {q: sorted((i for i in rows if i != q), key=lambda i: (-(rows[q] @ rows[i]), i))[:5] for q in got}
    assert np.mean([len({*best[q]} & {*got[q]}) / 5 for q in got]) >= 0.9
    few = nearest_neighbours.nearest_by_product(df.filter("vec_id = 0"), df.filter("vec_id < 3"), k=5)
    assert few.count() == 2


def test_one_of_repeated_rows_stays(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, None), (3, None), (4, "another text"), (5, "x"), (5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jaccard_join.keep_one_of_each_group(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, text), (3, None), (4, "another text"), (5, "x"), (5, "y")]
