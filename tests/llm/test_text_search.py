"""Ranked search against scoring every document.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfkit.llm import text_search

TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def every_score(texts, query, k):
    """Ids and scores of the best texts, from the definition of the score."""
    counted = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    words = {i: sum(c.values()) for i, c in counted.items()}
    holding, found = Counter(t for c in counted.values() for t in c), []
    for i, count in counted.items():
        length = 75 + 25 * words[i] * len(counted) // sum(words.values())
        score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                    * (10**9 * count[t] // (1000 * count[t] + 12 * length)) for t in terms(query) if t in count)
        found += [(-score, i)] if score else []
    return [(i, -s) for s, i in sorted(found)[:k]]


def made_up(rng, n):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(n))


@pytest.mark.parametrize("postings", [1, 2_000_000])
def test_best_documents_match_every_score(spark, monkeypatch, postings):
    monkeypatch.setattr(text_search, "SHARD_POSTINGS", postings)
    rng = random.Random(postings)
    texts = [None, "", "-- !", "É é ÉA a_B", "日本 w1 W1", "w1 " * 200_000]
    texts += [made_up(rng, rng.choice([1, 5, 40, 300])) for _ in range(250)] + [made_up(rng, 30)] * 40
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, id int, rank int")
    asked = [made_up(rng, n) for n in (1, 3, 30, 80)] + [None, "", "nowhere", "É w1 w1 w2", texts[-1]]
    queries = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = {}
    for r in text_search.search(docs, queries, k=10).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == {q: want for q, text in enumerate(asked) if (want := every_score(texts, text, 10))}


def test_queries_in_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 7} common") for i in range(30)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"word{i} common") for i in range(7)] * 2, "item_id long, text string")
    def rows():
        return sorted(map(tuple, text_search.search(docs, queries, k=3).collect()))
    whole = rows()
    assert len(whole) == 42
    monkeypatch.setattr(text_search, "QUERY_BYTES", 40)
    assert rows() == whole


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (4, "c"), (5, "d"), (6, "e")], "doc_id long, text string")
    queries = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert [r.doc_id for r in text_search.search(docs, queries).orderBy("rank").collect()] == [3, None]
    assert text_search.search(docs.limit(0), queries).collect() == []
    assert text_search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_joint_impacts_bound_the_rest_tightly():
    rng = np.random.default_rng(4)
    pairs = [(a, b) for a in range(8) for b in range(a + 1, 8)]
    held = rng.random((60, 8)) < 0.5
    docs, found = np.nonzero(held)
    impacts = rng.integers(1, 100, len(docs))
    shard = text_search.Shard(np.arange(60), found.astype(np.int32), docs, impacts, 8, pairs)
    table = np.zeros((60, 8), int)
    table[docs, found] = impacts
    asked = dict(enumerate([1, 2, 1, 1, 3, 1, 1, 1]))
    weights = np.array(list(asked.values()))
    tighter = 0
    for place, rest in enumerate(shard.rests(list(range(8)), asked)):
        assert rest >= (table * weights)[:, place:].sum(axis=1).max(initial=0)
        assert rest <= (table.max(axis=0) * weights)[place:].sum()
        tighter += rest < (table.max(axis=0) * weights)[place:].sum()
    assert tighter
