"""Jobs that build the normalized tables from the staging table alone.

Each job takes ``(spark, base)`` where ``base`` is a folder of Parquet tables
(``staged_books.parquet``, ...) and returns a DataFrame.  The SQL constants
state the same results declaratively; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.operators import checks as C
from shelfkit.operators import normalize as N
from shelfkit.operators.keys import dense_number, first_seen
from shelfkit.operators.load import store_rejects
from shelfkit.session import work_dir
from shelfkit.sources.tables import Catalog
from shelfkit.sources.targets import TableStore
from shelfkit.spec import AUTHOR, BOOK, BOOK_AUTHOR, CATEGORY, PUBLISHER, SUPPLIER, Dimension


def _dimension(spark: SparkSession, base: str, dim: Dimension) -> DataFrame:
    staged = Catalog(spark, base).staged()
    out = N.dimension(staged, dim)
    return out.select(F.col(dim.id_col).cast("int"), F.col(dim.name_col))


def dim_author(spark: SparkSession, base: str) -> DataFrame:
    """Author dimension: distinct author strings numbered by first appearance."""
    return _dimension(spark, base, AUTHOR)


def dim_publisher(spark: SparkSession, base: str) -> DataFrame:
    """Publisher dimension: distinct publisher strings numbered by first appearance."""
    return _dimension(spark, base, PUBLISHER)


def dim_supplier(spark: SparkSession, base: str) -> DataFrame:
    """Supplier dimension: distinct supplier strings numbered by first appearance."""
    return _dimension(spark, base, SUPPLIER)


def dim_category(spark: SparkSession, base: str) -> DataFrame:
    """Category dimension: distinct category strings numbered by first appearance."""
    return _dimension(spark, base, CATEGORY)


def book_table(spark: SparkSession, base: str, rejects_dir: str | None = None) -> DataFrame:
    """Book entity table: each SKU once from its first row, with dimension ids.

    Rows with a NULL SKU (``null_key``) and later rows of a repeated SKU
    (``duplicate_key``) are written with their reason to a rejects table in ``rejects_dir``.
    """
    staged = Catalog(spark, base).staged()
    verdicts = C.primary_key(staged.select("src_seq", BOOK.key), [BOOK.key])
    store_rejects(staged, verdicts, TableStore(spark, rejects_dir or work_dir(spark, "book-rejects")))
    dims = N.dimensions(staged, list(BOOK.references))
    books = N.entity(staged, BOOK, dims)
    return books.select(*[F.col(c) for c in [BOOK.key, *BOOK.carried]],
                        *[F.col(d.id_col).cast("int") for d in BOOK.references])


def book_author_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Book-author links: distinct (sku, author_id) pairs of rows with a SKU."""
    staged = Catalog(spark, base).staged()
    authors = N.dimension(staged, AUTHOR)
    links = N.bridge(staged, BOOK_AUTHOR, authors)
    return links.select("sku", F.col("author_id").cast("int"))


def distinct_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Distinct publisher strings with their first sequence number and row count."""
    staged = Catalog(spark, base).staged()
    return first_seen(staged, "publisher", count_col="rows").select(
        "publisher", "first_seq", "rows")


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct SKU numbered 1..N without gaps by first appearance."""
    staged = Catalog(spark, base).staged().where(F.col("sku").isNotNull())
    members = first_seen(staged, "sku")
    return dense_number(members, "first_seq", "sku_no").select("sku", "first_seq", "sku_no")


def _dim_sql(col: str, id_col: str, name_col: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS {id_col}, "
            f"{col} AS {name_col} FROM (SELECT {col}, min(src_seq) AS first_seq "
            f"FROM staged_books GROUP BY {col}) m")


DIM_AUTHOR_SQL = _dim_sql("author", "author_id", "author_name")
DIM_PUBLISHER_SQL = _dim_sql("publisher", "publisher_id", "publisher_name")
DIM_SUPPLIER_SQL = _dim_sql("supplier", "supplier_id", "supplier_name")
DIM_CATEGORY_SQL = _dim_sql("category", "category_id", "category_name")

BOOK_TABLE_SQL = f"""
WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY src_seq) AS rn
    FROM staged_books WHERE sku IS NOT NULL) r
  WHERE rn = 1
), pub AS ({DIM_PUBLISHER_SQL}), sup AS ({DIM_SUPPLIER_SQL}), cat AS ({DIM_CATEGORY_SQL})
SELECT f.sku, f.title, f.sale_price, f.list_price, f.discount, f.rating, f.review_count,
       f.pub_year, f.dimensions, f.weight, f.page_count, f.binding, f.description,
       pub.publisher_id, sup.supplier_id, cat.category_id
FROM first_rows f
LEFT JOIN pub ON f.publisher IS NOT DISTINCT FROM pub.publisher_name
LEFT JOIN sup ON f.supplier IS NOT DISTINCT FROM sup.supplier_name
LEFT JOIN cat ON f.category IS NOT DISTINCT FROM cat.category_name
"""

BOOK_AUTHOR_BRIDGE_SQL = f"""
WITH a AS ({DIM_AUTHOR_SQL})
SELECT DISTINCT s.sku, a.author_id
FROM staged_books s JOIN a ON s.author IS NOT DISTINCT FROM a.author_name
WHERE s.sku IS NOT NULL
"""

DISTINCT_FIRST_SEEN_SQL = """
SELECT publisher, min(src_seq) AS first_seq, count(*) AS rows
FROM staged_books GROUP BY publisher
"""

SURROGATE_KEYS_SQL = """
SELECT sku, first_seq, row_number() OVER (ORDER BY first_seq) AS sku_no
FROM (SELECT sku, min(src_seq) AS first_seq FROM staged_books WHERE sku IS NOT NULL GROUP BY sku) m
"""
