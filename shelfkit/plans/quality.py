"""Data-quality findings: near-duplicate names, colliding keys, ignored and stale prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.functions.text import fold_name, fold_sku
from shelfkit.sources.tables import Catalog

_DIMENSIONS = ["author", "publisher", "supplier", "category"]


def name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Names the exact-match loader keeps apart although they differ only in case,
    spacing or Unicode composition.

    Values are reduced to distinct names with their row counts first, so the
    folding (a vectorized UDF for NFC) runs once per distinct name.
    """
    staged = Catalog(spark, base).staged()
    parts = []
    for dim in _DIMENSIONS:
        counts = staged.where(F.col(dim).isNotNull()).groupBy(dim).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(dim).alias("dimension"), F.col(dim).alias("value"), "rows"))
    values = reduce(lambda a, b: a.unionByName(b), parts).withColumn("folded", fold_name("value"))
    shared = values.groupBy("dimension", "folded").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return values.join(shared.select("dimension", "folded"), ["dimension", "folded"], "left_semi").select(
        "dimension", "value", "folded", "rows")


def sku_collation_collisions(spark: SparkSession, base: str) -> DataFrame:
    """SKUs distinct to the loader that a case-insensitive, trailing-space-insensitive
    key comparison would merge."""
    cat = Catalog(spark, base)
    staged = cat.staged().where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("staged_rows"))
    stored = cat.stored("book").where(F.col("sku").isNotNull()).select("sku").distinct().withColumn(
        "in_stored", F.lit(True))
    keys = staged.join(stored, "sku", "full").select(
        "sku", F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
        F.coalesce("in_stored", F.lit(False)).alias("in_stored")).withColumn("folded", fold_sku("sku"))
    shared = keys.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return keys.join(shared.select("folded"), "folded", "left_semi").select(
        "sku", "folded", "staged_rows", "in_stored")


def ignored_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """SKUs whose later staged rows carry prices that first-write-wins loading ignores."""
    staged = Catalog(spark, base).staged().where(F.col("sku").isNotNull())
    per = staged.groupBy("sku").agg(
        F.min_by("sale_price", "src_seq").alias("first_price"),
        F.max_by("sale_price", "src_seq").alias("last_price"),
        F.countDistinct("sale_price").alias("prices"),
        F.min("sale_price").alias("min_price"), F.max("sale_price").alias("max_price"))
    return per.where(F.col("prices") >= 2).select(
        "sku", "first_price", "last_price", F.col("prices").cast("long"), "min_price", "max_price")


def price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored prices that differ from the latest staged price of the same SKU."""
    cat = Catalog(spark, base)
    latest = cat.staged().where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.max_by("sale_price", "src_seq").alias("latest_price"), F.max("src_seq").alias("latest_seq"))
    stored = cat.stored("book").select("sku", F.col("sale_price").alias("stored_price"))
    joined = stored.join(latest, "sku")
    differs = F.col("latest_price").isNotNull() & (
        F.col("stored_price").isNull() | (F.col("stored_price") != F.col("latest_price")))
    return joined.where(differs).select("sku", "stored_price", "latest_price", "latest_seq")


NAME_VARIANTS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{d}' AS dimension, value, folded, rows, count(*) OVER (PARTITION BY folded) AS n
  FROM (SELECT {d} AS value, lower(regexp_replace(trim(nfc_normalize({d})), '\\s+', ' ', 'g')) AS folded,
               count(*) AS rows
        FROM staged_books WHERE {d} IS NOT NULL GROUP BY {d}) v) w WHERE n >= 2""" for d in _DIMENSIONS)
NAME_VARIANTS_SQL = f"SELECT dimension, value, folded, rows FROM ({NAME_VARIANTS_SQL}) x"

SKU_COLLATION_COLLISIONS_SQL = """
WITH s AS (SELECT sku, count(*) AS staged_rows FROM staged_books WHERE sku IS NOT NULL GROUP BY sku),
b AS (SELECT DISTINCT sku FROM stored_book WHERE sku IS NOT NULL),
k AS (SELECT coalesce(s.sku, b.sku) AS sku, coalesce(s.staged_rows, 0) AS staged_rows,
             b.sku IS NOT NULL AS in_stored FROM s FULL JOIN b ON s.sku = b.sku),
f AS (SELECT *, lower(regexp_replace(sku, ' +$', '')) AS folded FROM k)
SELECT sku, folded, staged_rows, in_stored FROM (
  SELECT *, count(*) OVER (PARTITION BY folded) AS n FROM f) x WHERE n >= 2
"""

IGNORED_PRICE_CHANGES_SQL = """
SELECT sku, arg_min_null(sale_price, src_seq) AS first_price, arg_max_null(sale_price, src_seq) AS last_price,
       count(DISTINCT sale_price) AS prices, min(sale_price) AS min_price, max(sale_price) AS max_price
FROM staged_books WHERE sku IS NOT NULL GROUP BY sku HAVING count(DISTINCT sale_price) >= 2
"""

PRICE_DRIFT_SQL = """
WITH l AS (SELECT sku, arg_max_null(sale_price, src_seq) AS latest_price, max(src_seq) AS latest_seq
           FROM staged_books WHERE sku IS NOT NULL GROUP BY sku)
SELECT b.sku, b.sale_price AS stored_price, l.latest_price, l.latest_seq
FROM stored_book b JOIN l ON b.sku = l.sku
WHERE l.latest_price IS NOT NULL AND (b.sale_price IS NULL OR b.sale_price <> l.latest_price)
"""


# Stored dimensions and the stored table that refers to each: (dimension, id, name, referring table).
_STORED_REFERRERS = [
    ("author", "author_id", "author_name", "stored_book_author"),
    ("publisher", "publisher_id", "publisher_name", "stored_book"),
    ("supplier", "supplier_id", "supplier_name", "stored_book"),
    ("category", "category_id", "category_name", "stored_book"),
]


def dimension_merge_plan(spark: SparkSession, base: str) -> DataFrame:
    """Plan the cleanup of near-duplicate stored members: each member whose
    folded name (NFC, trimmed, single spaces, lower case) equals another
    member's, the canonical member it would merge into (smallest id of the
    group), and how many stored rows refer to it and would be re-pointed.

    Folding runs on the distinct stored names only; reference counts are one
    combining aggregate per referring table.
    """
    cat = Catalog(spark, base)
    parts = []
    for dim, id_col, name_col, referrer in _STORED_REFERRERS:
        members = (cat.table(f"stored_{dim}").where(F.col(name_col).isNotNull())
                   .select(F.col(id_col).alias("member_id"), F.col(name_col).alias("member_name"))
                   .withColumn("folded", fold_name("member_name")))
        groups = members.groupBy("folded").agg(
            F.min("member_id").alias("canonical_id"),
            F.min_by("member_name", "member_id").alias("canonical_name"),
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
        refs = cat.table(referrer).groupBy(id_col).agg(F.count(F.lit(1)).alias("referring_rows"))
        merges = (members.join(groups, "folded").where(F.col("member_id") != F.col("canonical_id"))
                  .join(refs, F.col("member_id") == refs[id_col], "left"))
        parts.append(merges.select(
            F.lit(dim).alias("dimension"), F.col("member_id").cast("long"), "member_name", "folded",
            F.col("canonical_id").cast("long"), "canonical_name",
            F.coalesce("referring_rows", F.lit(0)).cast("long").alias("referring_rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


DIMENSION_MERGE_PLAN_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH m AS (SELECT {i} AS member_id, {n} AS member_name,
                    lower(regexp_replace(trim(nfc_normalize({n})), '\\s+', ' ', 'g')) AS folded
             FROM stored_{d} WHERE {n} IS NOT NULL),
  g AS (SELECT folded, min(member_id) AS canonical_id, arg_min(member_name, member_id) AS canonical_name
        FROM m GROUP BY folded HAVING count(*) >= 2),
  r AS (SELECT {i} AS rid, count(*) AS c FROM {ref} GROUP BY {i})
  SELECT '{d}' AS dimension, m.member_id, m.member_name, m.folded, g.canonical_id, g.canonical_name,
         coalesce(r.c, 0) AS referring_rows
  FROM m JOIN g ON m.folded = g.folded LEFT JOIN r ON m.member_id = r.rid
  WHERE m.member_id <> g.canonical_id) x""" for d, i, n, ref in _STORED_REFERRERS)
