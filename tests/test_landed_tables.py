"""What jobs write beside their result: rejected rows, and tables as declared.  All rows are made up."""

from collections import Counter

import pytest

from shelfkit.plans.first_load import book_table
from shelfkit.plans.loads import declare_tables
from shelfkit.plans.validation import staging_quarantine
from shelfkit.sources.targets import REJECTS_TABLE
from shelfkit.spec import STAGING_SCHEMA

ROWS = [
    {"src_seq": 1, "sku": "A", "title": "One", "author": "An", "sale_price": 5.0},
    {"src_seq": 2, "sku": "A", "title": "One again"},
    {"src_seq": 3, "sku": None, "title": "No key"},
    {"src_seq": 4, "sku": "B", "title": "x" * 256},
    {"src_seq": 5, "sku": "C", "title": "\U0001F4D6" * 128},
    {"src_seq": 70_000_000, "sku": "A", "description": "y" * 1000},
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("staged")
    rows = [tuple(r.get(c) for c in STAGING_SCHEMA.names) for r in ROWS]
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(f"{base}/staged_books.parquet")
    return str(base)


@pytest.mark.parametrize("job, expected", [
    (staging_quarantine, {2: "duplicate_key", 3: "null_key", 4: "too_long", 5: "too_long", 70_000_000: "duplicate_key"}),
    (book_table, {2: "duplicate_key", 3: "null_key", 70_000_000: "duplicate_key"}),
])
def test_rejected_rows_are_stored_once_with_their_reason(spark, small, tmp_path, job, expected):
    titles = {r["src_seq"]: r.get("title") for r in ROWS}
    for _ in range(2):
        job(spark, small, str(tmp_path))
        stored = spark.read.parquet(f"{tmp_path}/{REJECTS_TABLE}").collect()
        assert Counter((r.src_seq, r.reason, r.title) for r in stored) == Counter(
            (seq, reason, titles[seq]) for seq, reason in expected.items())


def test_declared_tables_list_every_column(spark, small):
    found = {(r.table_name, r.column_name): r for r in declare_tables(spark, small).collect()}
    assert Counter(table for table, _ in found) == {
        "staging": 18, "author": 2, "publisher": 2, "supplier": 2, "category": 2, "book": 16, "book_author": 2}
    landed = {c: found["staging", c].filled for c in ("src_seq", "sku", "title", "author", "sale_price", "description", "weight")}
    assert landed == {"src_seq": 5, "sku": 4, "title": 4, "author": 1, "sale_price": 1, "description": 1, "weight": 0}
    assert all(r.filled == 0 for (table, _), r in found.items() if table != "staging")
    assert [tuple(found[at])[2:7] for at in [
        ("staging", "src_seq"), ("staging", "title"), ("staging", "description"), ("author", "author_id"), ("book", "sku"),
        ("book", "publisher_id"), ("book_author", "sku"), ("book_author", "author_id")]] == [
        (1, "bigint", None, False, None), (3, "string", 255, False, None), (18, "string", None, False, None),
        (1, "int", None, True, None), (1, "string", 255, True, None), (14, "int", None, False, "publisher"),
        (1, "string", 255, True, "book"), (2, "int", None, True, "author")]
