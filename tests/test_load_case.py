"""A hand-checked two-run load: ids by first appearance, NULL members, first
write wins, new links for known books, repeated runs add nothing."""

import uuid

from pyspark.sql import functions as F

from shelfkit.operators.load import load
from shelfkit.session import checkpoint_dir
from shelfkit.sources.targets import TableStore
from shelfkit.spec import STAGING_SCHEMA

COLS = ["src_seq", "sku", "category", "supplier", "publisher", "author", "sale_price"]

# Made-up catalog rows for the test.
RUN_1 = [
    (1, "B1", "Văn học", "S1", "P2", "Lan", 80.0),
    (2, "B2", "Kinh tế", "S1", "P1", "An", 50.0),
    (3, "B3", None, "S2", "P2", None, 70.0),
    (4, "B1", "Văn học", "S1", "P2", "An", 75.0),
    (5, "B2", "Kinh tế", "S1", "P1", "An", 50.0),
    (6, None, "Văn học", "S2", "P1", "An, Lan", 10.0),
]
RUN_2 = [
    (7, "B4", "Kinh tế", "S3", "P1", "Minh", 40.0),
    (8, "B2", "Kinh tế", "S1", "P1", "Lan", 45.0),
]


def staged(spark, rows):
    df = spark.createDataFrame(rows, "src_seq long, sku string, category string, supplier string, "
                                     "publisher string, author string, sale_price double")
    return df.select([F.col(f.name).cast(f.dataType) if f.name in COLS
                      else F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def table(store, name, *cols):
    return sorted((tuple(r) for r in store.read(name).select(*cols).collect()), key=repr)


def new_store(spark):
    return TableStore(spark, f"{checkpoint_dir(spark)}/test-store-{uuid.uuid4().hex}")


def test_two_runs(spark):
    store = new_store(spark)
    first = load(staged(spark, RUN_1), store)
    assert first.counts == {"author": 4, "publisher": 2, "supplier": 2, "category": 3, "book": 3,
                            "book_author": 4}
    assert table(store, "author", "author_id", "author_name") == sorted(
        [(1, "Lan"), (2, "An"), (3, None), (4, "An, Lan")], key=repr)
    assert table(store, "publisher", "publisher_id", "publisher_name") == [(1, "P2"), (2, "P1")]
    assert table(store, "category", "category_id", "category_name") == sorted(
        [(1, "Văn học"), (2, "Kinh tế"), (3, None)], key=repr)
    assert table(store, "book", "sku", "sale_price", "publisher_id", "supplier_id", "category_id") == [
        ("B1", 80.0, 1, 1, 1), ("B2", 50.0, 2, 1, 2), ("B3", 70.0, 1, 2, 3)]
    assert table(store, "book_author", "sku", "author_id") == [("B1", 1), ("B1", 2), ("B2", 2), ("B3", 3)]
    rejects = table(store, "rejected_rows", "src_seq", "reason")
    assert rejects == [(4, "duplicate_key"), (5, "duplicate_key"), (6, "null_key")]

    second = load(staged(spark, RUN_2), store)
    assert second.counts == {"author": 1, "publisher": 0, "supplier": 1, "category": 0, "book": 1,
                             "book_author": 2}
    assert (5, "Minh") in table(store, "author", "author_id", "author_name")
    assert ("B2", 50.0, 2, 1, 2) in table(store, "book", "sku", "sale_price", "publisher_id",
                                          "supplier_id", "category_id")
    assert table(store, "book_author", "sku", "author_id") == [
        ("B1", 1), ("B1", 2), ("B2", 1), ("B2", 2), ("B3", 3), ("B4", 5)]

    for rows in (RUN_1, RUN_2):
        again = load(staged(spark, rows), store)
        assert set(again.counts.values()) == {0}


def test_empty_input_writes_nothing(spark):
    store = new_store(spark)
    load(staged(spark, RUN_1), store)
    before = {t: store.row_count(t) for t in store.model.table_names}
    result = load(staged(spark, RUN_1).where(F.lit(False)), store)
    assert set(result.counts.values()) == {0}
    assert {t: store.row_count(t) for t in store.model.table_names} == before


def test_length_limit_in_utf16_units(spark):
    store = new_store(spark)
    emoji = "\U0001F4DA" * 128          # 128 characters, 256 UTF-16 units
    rows = [(1, "L1", "C", "S", "P", "a" * 255, 1.0),
            (2, "L2", "C", "S", "P", "b" * 256, 1.0),
            (3, "L3", "C", "S", "P", emoji, 1.0),
            (4, "L4", "C", "S", "P", "\U0001F4DA" * 127, 1.0)]
    result = load(staged(spark, rows), store)
    assert result.counts["book"] == 2
    assert table(store, "rejected_rows", "src_seq", "reason") == [(2, "too_long"), (3, "too_long")]


def test_names_compare_exactly(spark):
    store = new_store(spark)
    rows = [(1, "K1", "C", "S", "P", "An", 1.0), (2, "K2", "C", "S", "P", "an", 1.0),
            (3, "K3", "C", "S", "P", "An ", 1.0), (4, "K4", "C", "S", "P", "Ánh", 1.0),
            (5, "K5", "C", "S", "P", "Ánh", 1.0)]
    load(staged(spark, rows), store)
    assert store.row_count("author") == 5


def test_partial_load_then_rerun_converges(spark):
    clean, broken = new_store(spark), new_store(spark)
    rows = staged(spark, RUN_1 + RUN_2)
    load(rows, clean)
    load(rows, broken, tables=["author", "publisher", "supplier", "category"])
    load(rows, broken)
    for t in clean.model.table_names:
        cols = clean.read(t).columns
        assert table(clean, t, *cols) == table(broken, t, *cols)
