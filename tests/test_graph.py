import random

from shelfkit.operators.graph import linked_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        lo, hi = sorted((root(a), root(b)))
        parent[hi] = lo
    return {x: root(x) for x in parent}


def labels_of(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.label for r in linked_components(df, "a", "b").collect()}


def test_long_chain_in_descending_order(spark):
    links = [(i + 1, i) for i in reversed(range(400))]
    assert labels_of(spark, links) == union_find(links)


def test_random_links_with_loops_and_repeats(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (999, 999), (5, 6), (5, 6)]
    assert labels_of(spark, links) == union_find(links)


def test_no_links(spark):
    assert labels_of(spark, []) == {}
