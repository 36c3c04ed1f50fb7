"""Lexical search, source mixing and phrases against plain versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from veil.llm import collocations, lexical_search, mixing

WORDS = [f"w{i}" for i in range(40)] + ["Émile", "ÀB", "x1", "42"]


def made_up_texts(seed: int, rows: int, signs: str = " ,-") -> list[str | None]:
    rng = random.Random(seed)
    texts = []
    for _ in range(rows):
        words = rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=rng.choice([0, 1, 3, 20, 200]))
        texts.append("".join(w.upper() * (rng.random() < 0.2) or w for w in words for w in (w, rng.choice(signs))))
    return [None, "", " \n ", *texts, *texts[:5]]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


# ---- lexical search ------------------------------------------------------------------------


def ranked(docs: list[tuple], items: list[tuple], k: int) -> dict:
    """Every document scored for every item."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(doc_id, Counter(term.findall(lower(text)))) for doc_id, text in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    best = {}
    for item_id, text in items:
        scores = []
        for doc_id, held in counts:
            m = 100 - 50 + (50 * held.total() * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m))
                for t in set(term.findall(lower(text)))
                if held[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        best[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return best


@pytest.mark.parametrize("block_queries", [3, 1000])
def test_search_finds_the_best_of_all_documents(spark, block_queries):
    docs = list(enumerate(made_up_texts(1, 120)))
    items = list(enumerate([*made_up_texts(2, 12), "nowhere", "w1 w2 w3 w4 w5", "w1 w2 w3 w4 w6", "w1 w2 w3 w4 w5"]))
    got = lexical_search.search_documents(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(*i, 7) for i in items], "item_id int, text string, rank int"),
        k=9,
        block_queries=block_queries,
    )
    found = defaultdict(list)
    for r in got.orderBy("item_id", "rank").collect():
        found[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == {i: rows for i, rows in ranked(docs, items, 9).items() if rows}


def test_queries_share_partial_scores():
    queries = [{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, set(), {6}]
    plan = lexical_search.share_terms(queries, 7)
    held = [{t} for t in range(7)]
    for parts in plan.sums:
        assert sum(len(held[p]) for p in parts) == len(set().union(*[held[p] for p in parts]))
        held.append(set().union(*[held[p] for p in parts]))
    for query, nodes in zip(queries, plan.query_nodes):
        assert sorted(t for node in nodes for t in held[node]) == sorted(query)
    # {0, 1} is added up once for three queries, {0, 1, 2} once for two.
    assert {0, 1} in held and {0, 1, 2} in held
    assert sum(map(len, plan.query_nodes)) < sum(map(len, queries)) - 3


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, None)], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.search_documents(docs.filter("doc_id = 1"), items).count() == 0
    assert [r.doc_id for r in lexical_search.search_documents(docs, items).collect()] == [2]


# ---- mixing --------------------------------------------------------------------------------


def budgets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share by weight; while some budget is above its limit, fix it there and share the rest anew."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    fixed: dict = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        open_weight = sum(w for s, w in weight.items() if s not in fixed)
        share = {s: left * weight[s] / open_weight for s in sources if s not in fixed}
        above = {s: most * sizes[s] for s in share if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_mix_meets_the_budgets(spark):
    rng = random.Random(4)
    sources = [None, "", "b", "ä", "Z", "hot", "hot", "hot", "hot", "hot"]
    rows = [(i % 190, text, rng.choice(sources), 5) for i, text in enumerate(made_up_texts(3, 200, " \t\n "))]
    rows += [(900 + i, "a b c", "small", 5) for i in range(2)] + [(990, None, "empty", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(docs).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, words(text)) for i, text, _, _ in rows)
    sizes: Counter = Counter()
    for _, text, source, _ in rows:
        sizes[source] += words(text)
    want = budgets(sizes)
    taken: Counter = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.epochs * r.size <= r.taken <= min(3, r.epochs + 1) * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) < 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7, "text")).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    # A source of 4,000 documents gets five eighths of 5,280 words, about 80 percent of its own.
    docs = spark.range(4000).selectExpr("id AS doc_id", "'x' AS text", "'a' AS source")
    rest = spark.range(4000, 5280).selectExpr("id AS doc_id", "'x' AS text", "IF(id % 3 = 0, 'c', 'b') AS source")
    good = mixing.F.col("doc_id") % 2 == 0
    mix = mixing.mix_sources(docs.union(rest), quality=mixing.F.when(good, 1.0).otherwise(0.25)).filter("source = 'a'")
    drawn = {r["good"]: r["sum(taken)"] for r in mix.groupBy((mixing.F.col("doc_id") % 2 == 0).alias("good")).sum("taken").collect()}
    assert drawn[True] > 1.3 * drawn[False] > 0


# ---- phrases -------------------------------------------------------------------------------


def plain_phrases(docs: list[tuple], longest: int, least: int, covered: int, k: int) -> list[tuple]:
    f: dict = defaultdict(Counter)
    n: Counter = Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= covered * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(10**6 * a * a // (counts[p[:i]] * counts[p[i:]]), i) for i in range(1, len(p))]
            score, cut = min(cuts)
            best.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:k], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return rows


@pytest.mark.parametrize("longest, least, covered, k", [(3, 10, 50, 2000), (4, 4, 70, 25), (2, 1, 50, 2000)])
def test_phrases_are_those_of_plain_counting(spark, monkeypatch, longest, least, covered, k):
    monkeypatch.setattr(collocations, "SHARE_BYTES", 5_000)
    texts = made_up_texts(6, 150, "  \t   .\n") + ["the same words again and again"] * 12
    docs = [(random.Random(i).choice(["en", "fr", None, "und"]), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(4)
    got = collocations.mine_phrases(df, longest, least, covered, k).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(docs, longest, least, covered, k))
    assert collocations.mine_phrases(df.limit(0)).count() == 0
