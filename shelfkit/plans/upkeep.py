"""Jobs that keep a loaded warehouse right: refresh stored books from the latest
crawl, merge near-duplicate members, and start over from the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.functions.text import fold_name
from shelfkit.operators import changes as CH
from shelfkit.operators import checks as C
from shelfkit.operators.keys import last_rows, lookup, number_rows
from shelfkit.operators.load import extend_dimensions, load
from shelfkit.plans.feed import CONFORM_SCHEMA_SQL, SNAPSHOT_AS_INSERTS_SQL
from shelfkit.plans.loads import _DIMS, _LINKS_CTE, INITIAL_LOAD_SQL, _new_members_sql, books_with_ids, seeded_store
from shelfkit.plans.sql_text import ELIGIBLE_SQL
from shelfkit.session import materialize, work_dir
from shelfkit.sources.tables import Catalog
from shelfkit.sources.targets import TableStore
from shelfkit.spec import BOOK, BOOK_AUTHOR, BOOKS, DOCUMENT_FIELDS
from shelfkit.streaming import microbatch as P

_NAMES = [d.name_col for d in BOOK.references]


def refresh_books(staged: DataFrame, store: TableStore) -> DataFrame:
    """Replace the book target by its state after the latest crawl, missing members
    of its dimensions first.  Returns every book with names and what happened to it."""
    latest = last_rows(C.eligible(staged), BOOK.key)
    extend_dimensions(latest, store, list(BOOK.references))
    new, old = latest, store.read(BOOK.name)
    for ref in BOOK.references:
        members = store.read(ref.name)
        new = lookup(new, ref.source, members, ref.id_col, ref.name_col).withColumnRenamed(ref.source, ref.name_col)
        old = old.join(members, ref.id_col, "left")
    ids, shown = [d.id_col for d in BOOK.references], [*BOOK.carried, *_NAMES]
    both = old.select("sku", F.struct(*shown).alias("old"), F.struct(*ids).alias("old_ids")).join(
        new.select("sku", F.struct(*shown).alias("new"), F.struct(*ids).alias("new_ids")), "sku", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept")
              .when(same, "unchanged").otherwise("updated"))
    books = materialize(both.select(
        "sku", action.alias("action"), F.coalesce("new", "old").alias("book"),
        F.when(same, F.col("old_ids")).otherwise(F.coalesce("new_ids", "old_ids")).alias("ids")).select(
        "sku", "action", "book.*", "ids.*"))
    store.replace(BOOK.name, books)
    return books.select("sku", "action", *shown)


def refresh_stored_books(spark: SparkSession, base: str) -> DataFrame:
    """Update changed books, add new ones and keep the rest, from each SKU's latest row."""
    return refresh_books(Catalog(spark, base).staged(), seeded_store(spark, base, "refresh"))


def merge_members(store: TableStore) -> None:
    """Merge members of a dimension whose folded names are equal into the one with
    the smallest id, and redirect books and links to it."""
    survivors = {}
    for dim in BOOKS.dimensions:
        folded = store.read(dim.name).withColumn("folded", fold_name(dim.name_col))
        first = folded.groupBy("folded").agg(F.min(dim.id_col).alias("survivor"))
        merged = folded.join(first, folded["folded"].eqNullSafe(first["folded"])).select(
            dim.id_col, dim.name_col, "survivor")
        survivors[dim.name] = materialize(merged)

    def redirect(rows: DataFrame, dim) -> DataFrame:
        other = survivors[dim.name].where(F.col(dim.id_col) != F.col("survivor")).select(dim.id_col, "survivor")
        return rows.join(other, dim.id_col, "left").withColumn(
            dim.id_col, F.coalesce("survivor", dim.id_col)).drop("survivor")

    books = materialize(reduce(redirect, BOOK.references, store.read(BOOK.name)))
    links = materialize(redirect(store.read(BOOK_AUTHOR.name), BOOK_AUTHOR.dimension).distinct())
    for dim in BOOKS.dimensions:
        store.replace(dim.name, survivors[dim.name].where(F.col(dim.id_col) == F.col("survivor")))
    store.replace(BOOK.name, books)
    store.replace(BOOK_AUTHOR.name, links)


def merge_dimension_members(spark: SparkSession, base: str) -> DataFrame:
    """Every reference of a book to a member after an incremental load and a merge
    of near-duplicate members."""
    store = seeded_store(spark, base, "merge")
    load(Catalog(spark, base).staged(), store)
    merge_members(store)
    references = [(BOOK.name, d) for d in BOOK.references] + [(BOOK_AUTHOR.name, BOOK_AUTHOR.dimension)]
    parts = [store.read(table).where(F.col(d.id_col).isNotNull()).join(store.read(d.name), d.id_col, "left").select(
        F.lit(d.name).alias("dimension"), "sku", F.col(d.id_col).alias("member_id"),
        F.col(d.name_col).alias("member_name")) for table, d in references]
    return reduce(DataFrame.unionByName, parts)


def live_staging(export: DataFrame, decoded: DataFrame) -> DataFrame:
    """Exported documents by id, then the feed's inserts by message time, partition
    and offset, as staging rows numbered in that order."""
    order = ["_part", "_doc", "kafka_ts", "kafka_partition", "kafka_offset", "_seq"]
    copied = CH.snapshot(export).select(F.lit(0).alias("_part"), F.col("doc_id").alias("_doc"), *DOCUMENT_FIELDS)
    inserted = CH.conform(CH.inserted_documents(decoded)).select(
        F.lit(1).alias("_part"), F.col("src_seq").alias("_seq"), "kafka_ts", "kafka_partition", "kafka_offset",
        *DOCUMENT_FIELDS).distinct()
    return number_rows(copied.unionByName(inserted, allowMissingColumns=True), order, "src_seq").drop(*order)


def capture_from_scratch(spark: SparkSession, base: str) -> DataFrame:
    """Copy the existing documents into empty targets, then follow the topic in the
    order in which a live consumer of all its partitions sees it."""
    cat = Catalog(spark, base)
    store = P.declare_stream_tables(TableStore(spark, work_dir(spark, "scratch")))
    store.declare(P.STAGING_TABLE, BOOKS.staging)
    store.create_all()
    decoded = CH.decode(cat.feed())
    store.append(P.QUARANTINE_TABLE, CH.malformed(decoded))
    _, staged = store.append(P.STAGING_TABLE, live_staging(cat.export(), decoded))
    load(staged, store)
    return books_with_ids(store)


_OLD_SQL = """
SELECT b.*, p.publisher_name, s.supplier_name, c.category_name FROM stored_book b
LEFT JOIN stored_publisher p ON b.publisher_id = p.publisher_id
LEFT JOIN stored_supplier s ON b.supplier_id = s.supplier_id
LEFT JOIN stored_category c ON b.category_id = c.category_id"""

_SHOWN = [*BOOK.carried, *_NAMES]

REFRESH_STORED_BOOKS_SQL = f"""
WITH old AS ({_OLD_SQL}),
new AS (SELECT *, publisher AS publisher_name, supplier AS supplier_name, category AS category_name
        FROM ({ELIGIBLE_SQL}) e WHERE sku IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sku ORDER BY src_seq DESC) = 1)
SELECT coalesce(new.sku, old.sku) AS sku,
  CASE WHEN old.sku IS NULL THEN 'added' WHEN new.sku IS NULL THEN 'kept'
       WHEN {" AND ".join(f"old.{c} IS NOT DISTINCT FROM new.{c}" for c in _SHOWN)} THEN 'unchanged'
       ELSE 'updated' END AS action,
  {", ".join(f"CASE WHEN new.sku IS NULL THEN old.{c} ELSE new.{c} END AS {c}" for c in _SHOWN)}
FROM old FULL JOIN new ON old.sku = new.sku
"""

_REF_DIMS = [d for d in _DIMS if d[0] != "author"]

MERGE_DIMENSION_MEMBERS_SQL = f"""
WITH {_LINKS_CTE},
members AS ({" UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {i} AS member_id, {n} AS member_name FROM stored_{d} UNION ALL "
    f"SELECT * FROM ({_new_members_sql(d, i, n, r)}) x" for d, i, n, r in _DIMS)}),
folds AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(member_name)), '\\s+', ' ', 'g')) AS folded FROM members),
merged AS (SELECT *, min(member_id) OVER (PARTITION BY dimension, folded) AS survivor FROM folds),
new_books AS (SELECT * FROM elig e WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_book b WHERE b.sku = e.sku)
              QUALIFY row_number() OVER (PARTITION BY sku ORDER BY src_seq) = 1),
refs AS (SELECT 'author' AS dimension, sku, author_id AS id FROM stored_book_author
  UNION ALL SELECT 'author', sku, author_id FROM links
  {" ".join(f"UNION ALL SELECT '{d}', sku, {i} FROM stored_book UNION ALL SELECT '{d}', sku, (SELECT min(member_id) "
            f"FROM members m WHERE m.dimension = '{d}' AND m.member_name IS NOT DISTINCT FROM b.{d}) FROM new_books b"
            for d, i, _, _ in _REF_DIMS)})
SELECT DISTINCT refs.dimension, refs.sku, coalesce(m.survivor, refs.id) AS member_id, s.member_name
FROM refs LEFT JOIN merged m ON m.dimension = refs.dimension AND m.member_id = refs.id
LEFT JOIN members s ON s.dimension = refs.dimension AND s.member_id = m.survivor
WHERE refs.id IS NOT NULL
"""

_COLUMNS = ", ".join(DOCUMENT_FIELDS)

CAPTURE_FROM_SCRATCH_SQL = f"""
WITH staged_books AS (
  SELECT row_number() OVER (ORDER BY part, doc, kafka_ts, kafka_partition, kafka_offset, seq) AS src_seq, {_COLUMNS}
  FROM (SELECT 0 AS part, doc_id AS doc, NULL AS kafka_ts, NULL AS kafka_partition, NULL AS kafka_offset, NULL AS seq,
               {_COLUMNS} FROM ({SNAPSHOT_AS_INSERTS_SQL}) x
        UNION ALL
        SELECT 1, NULL, kafka_ts, kafka_partition, kafka_offset, src_seq, {_COLUMNS}
        FROM ({CONFORM_SCHEMA_SQL}) i
        JOIN (SELECT DISTINCT src_seq, kafka_ts, kafka_partition, kafka_offset FROM book_feed) f USING (src_seq)) s)
SELECT * FROM ({INITIAL_LOAD_SQL}) books
"""
