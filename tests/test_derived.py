"""Co-author components, late arrivals and the category classifier."""

import collections
import math
import unicodedata

import duckdb
import regex
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfkit.operators import classify as NB
from shelfkit.operators.keys import first_rows
from shelfkit.plans.feed import running_prior_max
from shelfkit.sources.tables import Catalog
from tests.conftest import folder


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_author = {}
    for author, sku in pairs:
        find(author)
        if sku in first_author:
            parent[find(author)] = find(first_author[sku])
        else:
            first_author[sku] = author
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    out = {}
    for group in members.values():
        key = min(group, key=lambda s: s.encode("utf-8"))
        for a in group:
            out[a] = (key, len(group))
    return out


def test_chunked_running_max_equals_window(spark):
    rows = [(p, o, (o * 37 + p * 11) % 50) for p in range(3) for o in range(40)]
    df = spark.createDataFrame(rows, "part int, off long, v long")
    chunked = running_prior_max(df, "part", "off", "v", "prior", chunk=7)
    w = Window.partitionBy("part").orderBy("off").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("prior", F.max("v").over(w))
    assert sorted(map(tuple, chunked.select("part", "off", "v", "prior").collect())) == \
        sorted(map(tuple, plain.collect()))


def brute_force_predictions(train_rows, test_rows):
    """Naive Bayes written out directly over Python lists."""
    tokens = lambda text: [t for t in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if t]
    counts, docs, vocab = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for _, label, text in train_rows:
        words = tokens(text)
        counts[label].update(words)
        docs[label] += 1
        vocab.update(words)
    total, v = sum(docs.values()), len(vocab)
    size = {c: sum(n.values()) for c, n in counts.items()}
    out = {}
    for key, _, text in test_rows:
        words = [w for w in tokens(text) if w in vocab]
        scores = {c: math.log(docs[c] / total) + sum(math.log((counts[c][w] + 1) / (size[c] + v)) for w in words)
                  for c in docs}
        out[key] = max(scores, key=lambda c: (scores[c], c))
    return out


def split_books(books):
    held_out = F.abs(F.xxhash64("sku")) % 5 == 0
    return books.where(~held_out), books.where(held_out)


def test_classifier_equals_brute_force_on_staged_books(spark, data_root):
    books = first_rows(Catalog(spark, folder(data_root, "odd")).staged(), "sku").where(
        F.col("category").isNotNull())
    train, test = split_books(books)
    model = NB.train(train, "sku", "category", ["title", "description"])
    got = {r["sku"]: r["label"] for r in NB.predict(model, test, "sku", ["title", "description"]).collect()}
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    as_rows = lambda df: [tuple(r) for r in df.select("sku", "category", text.alias("t")).collect()]
    want = brute_force_predictions(as_rows(train), as_rows(test))
    assert got == want


def test_classifier_held_out_accuracy_on_topical_texts(spark):
    # Made-up book texts for the test: each category has its own vocabulary.
    topics = {"Nấu ăn": ["bếp", "món", "nướng", "canh", "gia vị"],
              "Tin học": ["máy tính", "dữ liệu", "lập trình", "mạng", "phần mềm"],
              "Lịch sử": ["triều đại", "chiến tranh", "vua", "cổ đại", "di tích"]}
    filler = ["sách", "hay", "cho", "mọi", "người", "đọc"]
    rows = []
    for i in range(600):
        label = list(topics)[i % 3]
        words = [topics[label][(i * 7 + j) % 5] for j in range(3)] + [filler[(i + j) % 6] for j in range(6)]
        rows.append((f"S{i:04d}", label, " ".join(words[::2]), " ".join(words[1::2])))
    books = spark.createDataFrame(rows, "sku string, category string, title string, description string")
    train, test = split_books(books)
    model = NB.train(train, "sku", "category", ["title", "description"])
    pred = NB.predict(model, test, "sku", ["title", "description"]).join(test.select("sku", "category"), "sku")
    accuracy = pred.where(F.col("label") == F.col("category")).count() / test.count()
    assert accuracy >= 0.95


def fold(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()
