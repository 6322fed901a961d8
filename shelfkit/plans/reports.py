"""Catalog reports over the stored targets and the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfkit.operators.keys import first_rows
from shelfkit.sources.tables import Catalog

# Relative standard deviation asked of the approximate distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentiles (rank error at most n / accuracy).
PERCENTILE_ACCURACY = 10000


def _per_reference(spark: SparkSession, base: str, id_col: str, dim: str, name_col: str,
                   measures: list) -> DataFrame:
    """Aggregate stored books per foreign key (NULL is one group), then name it.

    The aggregate runs first, so the name lookup joins one row per group.
    """
    cat = Catalog(spark, base)
    books = cat.stored("book")
    agg = books.groupBy(id_col).agg(F.count(F.lit(1)).alias("books"), *measures)
    names = cat.stored(dim).groupBy(id_col).agg(F.min(name_col).alias(name_col))
    return agg.join(names, id_col, "left")


def books_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Stored books per category with the range and mean of the sale price."""
    out = _per_reference(spark, base, "category_id", "category", "category_name", [
        F.avg("sale_price").alias("avg_sale_price"), F.min("sale_price").alias("min_sale_price"),
        F.max("sale_price").alias("max_sale_price")])
    return out.select("category_id", "category_name", "books", "avg_sale_price", "min_sale_price",
                      "max_sale_price")


def publisher_price_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored books per publisher with mean discount and mean list and sale prices."""
    out = _per_reference(spark, base, "publisher_id", "publisher", "publisher_name", [
        F.avg("discount").alias("avg_discount"), F.avg("list_price").alias("avg_list_price"),
        F.avg("sale_price").alias("avg_sale_price")])
    return out.select("publisher_id", "publisher_name", "books", "avg_discount", "avg_list_price",
                      "avg_sale_price")


def author_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Per linked author: distinct books, their mean rating and largest review count."""
    cat = Catalog(spark, base)
    links = cat.stored("book_author").select("author_id", "sku").distinct()
    books = cat.stored("book").select("sku", "rating", "review_count")
    per_author = links.join(books, "sku", "left").groupBy("author_id").agg(
        F.count(F.lit(1)).alias("books"), F.avg("rating").alias("avg_rating"),
        F.max("review_count").alias("max_reviews"))
    names = cat.stored("author").groupBy("author_id").agg(F.min("author_name").alias("author_name"))
    return per_author.join(names, "author_id", "left").select(
        "author_id", "author_name", "books", "avg_rating", "max_reviews")


def supplier_share(spark: SparkSession, base: str) -> DataFrame:
    """Each supplier's share of the staged rows, with its distinct SKUs."""
    staged = Catalog(spark, base).staged()
    total = staged.count()
    per = staged.groupBy("supplier").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("sku").alias("skus"))
    return per.select("supplier", "rows", F.col("skus").cast("long"),
                      (F.col("rows") / F.lit(float(total))).alias("share"))


def top_discounts(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per category, the ``k`` books (first staged row of each SKU) with the deepest discount.

    A ranking window filtered to the first ``k`` lets Spark keep only the
    top ``k`` per category in each task before the shuffle, so a category
    holding most books is not sorted in one task.
    """
    books = first_rows(Catalog(spark, base).staged(), "sku").where(
        F.col("category").isNotNull() & F.col("discount").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("discount").desc(), F.col("sku").asc())
    ranked = books.select("category", "sku", "discount", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("category", F.col("rank").cast("int"), "sku",
                                                   "discount")


_MEMBER_COLUMNS = ["author", "publisher", "supplier", "category", "sku"]


def approx_distinct_members(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors, publishers, suppliers, categories and SKUs (HyperLogLog++)."""
    staged = Catalog(spark, base).staged()
    row = staged.agg(*[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in _MEMBER_COLUMNS])
    stack = ", ".join(f"'{c}', {c}" for c in _MEMBER_COLUMNS)
    return row.select(F.expr(f"stack({len(_MEMBER_COLUMNS)}, {stack}) as (column_name, approx_distinct)"))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate sale-price quartiles per category (NULL category is one group)."""
    staged = Catalog(spark, base).staged().where(F.col("sale_price").isNotNull())
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    per = staged.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("category", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


BOOKS_PER_CATEGORY_SQL = """
SELECT b.category_id, c.category_name, count(*) AS books, avg(sale_price) AS avg_sale_price,
       min(sale_price) AS min_sale_price, max(sale_price) AS max_sale_price
FROM stored_book b
LEFT JOIN (SELECT category_id, min(category_name) AS category_name FROM stored_category GROUP BY category_id) c
  ON b.category_id = c.category_id
GROUP BY b.category_id, c.category_name
"""

PUBLISHER_PRICE_SUMMARY_SQL = """
SELECT b.publisher_id, p.publisher_name, count(*) AS books, avg(discount) AS avg_discount,
       avg(list_price) AS avg_list_price, avg(sale_price) AS avg_sale_price
FROM stored_book b
LEFT JOIN (SELECT publisher_id, min(publisher_name) AS publisher_name FROM stored_publisher GROUP BY publisher_id) p
  ON b.publisher_id = p.publisher_id
GROUP BY b.publisher_id, p.publisher_name
"""

AUTHOR_CATALOG_SQL = """
WITH l AS (SELECT DISTINCT author_id, sku FROM stored_book_author)
SELECT l.author_id, a.author_name, count(*) AS books, avg(b.rating) AS avg_rating,
       max(b.review_count) AS max_reviews
FROM l LEFT JOIN stored_book b ON l.sku = b.sku
LEFT JOIN (SELECT author_id, min(author_name) AS author_name FROM stored_author GROUP BY author_id) a
  ON l.author_id = a.author_id
GROUP BY l.author_id, a.author_name
"""

SUPPLIER_SHARE_SQL = """
SELECT supplier, count(*) AS rows, count(DISTINCT sku) AS skus,
       count(*) / (SELECT count(*) FROM staged_books) AS share
FROM staged_books GROUP BY supplier
"""

TOP_DISCOUNTS_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY src_seq) AS rn
                          FROM staged_books WHERE sku IS NOT NULL) r WHERE rn = 1),
r AS (SELECT category, sku, discount,
             row_number() OVER (PARTITION BY category ORDER BY discount DESC, sku) AS rank
      FROM f WHERE category IS NOT NULL AND discount IS NOT NULL)
SELECT category, CAST(rank AS INTEGER) AS rank, sku, discount FROM r WHERE rank <= 5
"""

