"""Validation jobs: key, reference and length checks, scans and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfkit.functions.text import is_blank
from shelfkit.operators import checks as C
from shelfkit.operators.keys import anti_join, lookup
from shelfkit.operators.load import store_rejects
from shelfkit.session import work_dir
from shelfkit.sources.ranges import equal_depth_ranges, read_by_range
from shelfkit.sources.tables import Catalog
from shelfkit.sources.targets import TableStore
from shelfkit.plans.sql_text import TOO_LONG_SQL, utf16_units_sql
from shelfkit.spec import BOUNDED_COLUMNS, STAGING_SCHEMA


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Each staged row accepted or rejected by the book key (first row wins)."""
    staged = Catalog(spark, base).staged()
    return C.primary_key(staged, ["sku"]).select("src_seq", "sku", "status", "reason")


# Foreign keys of the stored targets: (child table, column, parent table, parent column).
STORED_REFERENCES = [
    ("stored_book", "publisher_id", "stored_publisher", "publisher_id"),
    ("stored_book", "supplier_id", "stored_supplier", "supplier_id"),
    ("stored_book", "category_id", "stored_category", "category_id"),
    ("stored_book_author", "sku", "stored_book", "sku"),
    ("stored_book_author", "author_id", "stored_author", "author_id"),
]


def foreign_key_split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Child rows of the stored targets: (accepted, orphans), one row per
    child row and checked column."""
    cat = Catalog(spark, base)
    accepted, orphans = [], []
    for child_t, col, parent_t, parent_col in STORED_REFERENCES:
        child = cat.table(child_t).select("sku", col)
        ok, bad = C.foreign_key(child, col, cat.table(parent_t), parent_col)
        label = [F.lit(child_t).alias("child_table"), F.lit(col).alias("child_column"),
                 F.col("sku"), F.col(col).cast("string").alias("ref")]
        accepted.append(ok.select(*label))
        orphans.append(bad.select(*label, F.col("reason")))
    union = lambda dfs: reduce(lambda a, b: a.unionByName(b), dfs)
    return union(accepted), union(orphans)


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """References in the stored book and link tables with no parent row."""
    _, orphans = foreign_key_split(spark, base)
    return orphans.select("child_table", "child_column", "sku", "ref")


def check_length(spark: SparkSession, base: str) -> DataFrame:
    """Staged values longer than the 255-unit bounded target columns."""
    staged = Catalog(spark, base).staged()
    return C.length_violations(staged).select(
        "src_seq", "column_name", "utf16_units", "char_count")


def staging_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate every staged row once; rejected rows are written with their reason
    to a quarantine table in ``out_dir``, and the per-row verdicts are returned."""
    staged = Catalog(spark, base).staged()
    verdicts = C.quarantine(staged)
    store_rejects(staged, verdicts, TableStore(spark, out_dir or work_dir(spark, "quarantine")))
    return verdicts.select("src_seq", "status", "reason")


STORED_KEYS = {
    "stored_author": ["author_id"],
    "stored_publisher": ["publisher_id"],
    "stored_supplier": ["supplier_id"],
    "stored_category": ["category_id"],
    "stored_book": ["sku"],
    "stored_book_author": ["sku", "author_id"],
}


def target_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of NULL keys, repeated keys and dangling references per stored table."""
    cat = Catalog(spark, base)
    parts = []
    for table, keys in STORED_KEYS.items():
        df = cat.table(table)
        nulls = df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])).agg(
            F.count(F.lit(1)).alias("violations"))
        parts.append(nulls.select(F.lit(table).alias("table_name"), F.lit("null_key").alias("check_name"),
                                  "violations"))
        dups = C.duplicate_count(df, keys)
        parts.append(dups.select(F.lit(table).alias("table_name"),
                                 F.lit("duplicate_key").alias("check_name"), "violations"))
    for child_t, col, parent_t, parent_col in STORED_REFERENCES:
        n = C.orphan_count(cat.table(child_t), col, cat.table(parent_t), parent_col)
        parts.append(n.select(F.lit(child_t).alias("table_name"), F.lit(f"fk_{col}").alias("check_name"),
                              "violations"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("table_name", "check_name", F.col("violations").cast("long"))


def anti_join_key(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows whose SKU the stored book table does not hold (NULL-safe)."""
    cat = Catalog(spark, base)
    return anti_join(cat.staged(), cat.stored("book"), [("sku", "sku")]).select("src_seq", "sku")


def anti_join_composite(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (sku, author_id) pairs of staged rows not yet in the stored link table."""
    cat = Catalog(spark, base)
    pairs = cat.staged().where(F.col("sku").isNotNull()).select("sku", "author").distinct()
    resolved = lookup(pairs, "author", cat.stored("author"), "author_id", "author_name")
    candidates = resolved.select("sku", "author_id").distinct()
    return anti_join(candidates, cat.stored("book_author"),
                     [("sku", "sku"), ("author_id", "author_id")])


def staging_scan(spark: SparkSession, base: str) -> DataFrame:
    """The whole staging table with its declared schema (nothing inferred).

    A Parquet scan is already split into parallel ranges of the files, so no
    shuffle is added; a staging table in a database is read with
    :func:`shelfkit.sources.tables.read_jdbc` in ranges of ``src_seq`` instead.
    An empty table yields an empty result and the load stops there.
    """
    staged = Catalog(spark, base).staged()
    if staged.isEmpty():
        return spark.createDataFrame([], STAGING_SCHEMA)
    return staged


def balanced_extract(spark: SparkSession, base: str, ranges: int = 16) -> DataFrame:
    """Extract the staging table in ranges of similar size; the limits and rows of each."""
    staged = Catalog(spark, base).staged()
    limits = equal_depth_ranges(staged, "src_seq", ranges)
    path = work_dir(spark, "extract")
    read_by_range(staged, "src_seq", limits).write.parquet(path)
    read = spark.read.parquet(path).groupBy("range_no").agg(F.count(F.lit(1)).alias("rows_read"))
    named = spark.createDataFrame([(n, *limit) for n, limit in enumerate(limits, 1)],
                                  "range_no int, lower_seq long, upper_seq long")
    return named.join(read, "range_no", "left").withColumn("rows_read", F.coalesce("rows_read", F.lit(0)))


TARGET_KEY_COLUMNS = {
    "stored_author": ("author_name", "author_id"),
    "stored_publisher": ("publisher_name", "publisher_id"),
    "stored_supplier": ("supplier_name", "supplier_id"),
    "stored_category": ("category_name", "category_id"),
}


def target_key_scan(spark: SparkSession, base: str) -> DataFrame:
    """The natural keys each stored target holds, read back as text.

    Only the key columns are selected, so the Parquet scans read nothing else.
    """
    cat = Catalog(spark, base)
    parts = []
    for table, (name_col, id_col) in TARGET_KEY_COLUMNS.items():
        parts.append(cat.table(table).select(F.lit(table).alias("table_name"),
                                             F.col(name_col).alias("key_text"),
                                             F.col(id_col).cast("long").alias("id")))
    parts.append(cat.table("stored_book").select(F.lit("stored_book").alias("table_name"),
                                                 F.col("sku").alias("key_text"),
                                                 F.lit(None).cast("long").alias("id")))
    parts.append(cat.table("stored_book_author").select(
        F.lit("stored_book_author").alias("table_name"),
        F.concat_ws("|", F.col("sku"), F.col("author_id").cast("string")).alias("key_text"),
        F.lit(None).cast("long").alias("id")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per staging column: NULL count, blank-string count and the row count.

    All counts come from one aggregate over the table, then are unpivoted.
    """
    staged = Catalog(spark, base).staged()
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in STAGING_SCHEMA.fields:
        aggs.append(F.sum(F.col(f.name).isNull().cast("long")).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.sum(F.coalesce(is_blank(f.name), F.lit(False)).cast("long")).alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e_{f.name}"))
    row = staged.agg(*aggs)
    n = len(STAGING_SCHEMA.fields)
    stack = ", ".join(f"'{f.name}', coalesce(n_{f.name}, 0L), coalesce(e_{f.name}, 0L)"
                      for f in STAGING_SCHEMA.fields)
    return row.select(F.expr(f"stack({n}, {stack}) as (column_name, null_count, empty_count)"),
                      F.col("_total").alias("total_rows"))


def key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each staged row's publisher replaced by the stored publisher id (every row kept)."""
    cat = Catalog(spark, base)
    out = lookup(cat.staged().select("src_seq", "publisher"), "publisher",
                 cat.stored("publisher"), "publisher_id", "publisher_name")
    return out.select("src_seq", "publisher", F.col("publisher_id").cast("long"))


_BOUNDED = BOUNDED_COLUMNS
_units_sql = utf16_units_sql


CHECK_PRIMARY_KEY_SQL = """
SELECT src_seq, sku,
  CASE WHEN sku IS NULL OR rn > 1 THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN sku IS NULL THEN 'null_key' WHEN rn > 1 THEN 'duplicate_key' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY src_seq) AS rn FROM staged_books) s
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'stored_book' AS child_table, 'publisher_id' AS child_column, sku, CAST(publisher_id AS VARCHAR) AS ref
FROM stored_book b WHERE publisher_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_publisher p WHERE p.publisher_id = b.publisher_id)
UNION ALL
SELECT 'stored_book', 'supplier_id', sku, CAST(supplier_id AS VARCHAR)
FROM stored_book b WHERE supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_supplier p WHERE p.supplier_id = b.supplier_id)
UNION ALL
SELECT 'stored_book', 'category_id', sku, CAST(category_id AS VARCHAR)
FROM stored_book b WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_category p WHERE p.category_id = b.category_id)
UNION ALL
SELECT 'stored_book_author', 'sku', sku, sku
FROM stored_book_author l WHERE sku IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_book b WHERE b.sku = l.sku)
UNION ALL
SELECT 'stored_book_author', 'author_id', sku, CAST(author_id AS VARCHAR)
FROM stored_book_author l WHERE author_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_author a WHERE a.author_id = l.author_id)
"""

CHECK_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT src_seq, '{c}' AS column_name, CAST({_units_sql(c)} AS INTEGER) AS utf16_units, "
    f"CAST(length({c}) AS INTEGER) AS char_count FROM staged_books "
    f"WHERE {c} IS NOT NULL AND {_units_sql(c)} > 255" for c in _BOUNDED)

_TOO_LONG_SQL = TOO_LONG_SQL

STAGING_QUARANTINE_SQL = f"""
WITH f AS (SELECT src_seq, sku, ({_TOO_LONG_SQL}) AS too_long FROM staged_books),
k AS (SELECT src_seq, row_number() OVER (PARTITION BY sku ORDER BY src_seq) AS rn
      FROM f WHERE NOT too_long AND sku IS NOT NULL)
SELECT f.src_seq,
  CASE WHEN f.too_long OR f.sku IS NULL OR k.rn > 1 THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN f.too_long THEN 'too_long' WHEN f.sku IS NULL THEN 'null_key'
       WHEN k.rn > 1 THEN 'duplicate_key' END AS reason
FROM f LEFT JOIN k ON f.src_seq = k.src_seq
"""

ANTI_JOIN_KEY_SQL = """
SELECT src_seq, sku FROM staged_books s
WHERE NOT EXISTS (SELECT 1 FROM stored_book b WHERE b.sku IS NOT DISTINCT FROM s.sku)
"""

ANTI_JOIN_COMPOSITE_SQL = """
WITH ids AS (SELECT author_name, min(author_id) AS author_id FROM stored_author GROUP BY author_name),
pairs AS (SELECT DISTINCT s.sku, ids.author_id FROM staged_books s
          LEFT JOIN ids ON s.author IS NOT DISTINCT FROM ids.author_name WHERE s.sku IS NOT NULL)
SELECT sku, author_id FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM stored_book_author l
                  WHERE l.sku IS NOT DISTINCT FROM p.sku AND l.author_id IS NOT DISTINCT FROM p.author_id)
"""

STAGING_SCAN_SQL = """
SELECT src_seq, sku, title, category, sale_price, list_price, discount, rating, review_count,
       supplier, publisher, pub_year, author, weight, dimensions, page_count, binding, description
FROM staged_books
"""

TARGET_KEY_SCAN_SQL = """
SELECT 'stored_author' AS table_name, author_name AS key_text, author_id AS id FROM stored_author
UNION ALL SELECT 'stored_publisher', publisher_name, publisher_id FROM stored_publisher
UNION ALL SELECT 'stored_supplier', supplier_name, supplier_id FROM stored_supplier
UNION ALL SELECT 'stored_category', category_name, category_id FROM stored_category
UNION ALL SELECT 'stored_book', sku, CAST(NULL AS BIGINT) FROM stored_book
UNION ALL SELECT 'stored_book_author', sku || '|' || CAST(author_id AS VARCHAR), CAST(NULL AS BIGINT)
FROM stored_book_author
"""

_STRING_COLS = [f.name for f in STAGING_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) - count({f.name}) AS null_count, "
    + (f"count(*) FILTER (WHERE regexp_matches({f.name}, '^[ \\t\\r\\n]*$')) AS empty_count, "
       if f.name in _STRING_COLS else "CAST(0 AS BIGINT) AS empty_count, ")
    + "count(*) AS total_rows FROM staged_books" for f in STAGING_SCHEMA.fields)

KEY_LOOKUP_SQL = """
WITH ids AS (SELECT publisher_name, min(publisher_id) AS publisher_id FROM stored_publisher GROUP BY publisher_name)
SELECT s.src_seq, s.publisher, ids.publisher_id
FROM staged_books s LEFT JOIN ids ON s.publisher IS NOT DISTINCT FROM ids.publisher_name
"""

_AUDIT_PARTS = []
for _t, _keys in STORED_KEYS.items():
    _null = " OR ".join(f"{k} IS NULL" for k in _keys)
    _AUDIT_PARTS.append(f"SELECT '{_t}' AS table_name, 'null_key' AS check_name, "
                        f"count(*) FILTER (WHERE {_null}) AS violations FROM {_t}")
    _k = ", ".join(_keys)
    _AUDIT_PARTS.append(f"SELECT '{_t}', 'duplicate_key', coalesce(sum(n - 1), 0) "
                        f"FROM (SELECT {_k}, count(*) AS n FROM {_t} GROUP BY {_k}) g")
for _c, _col, _p, _pc in STORED_REFERENCES:
    _AUDIT_PARTS.append(f"SELECT '{_c}', 'fk_{_col}', count(*) FROM {_c} c WHERE {_col} IS NOT NULL "
                        f"AND NOT EXISTS (SELECT 1 FROM {_p} p WHERE p.{_pc} = c.{_col})")
TARGET_INTEGRITY_AUDIT_SQL = ("SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM ("
                              + " UNION ALL ".join(_AUDIT_PARTS) + ") a")

