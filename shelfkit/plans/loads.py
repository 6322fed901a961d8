"""Load jobs: incremental loads into copies of the stored targets.

Each job starts a fresh target store under the session's shared work folder
whose base layer is the stored tables of ``base`` (read in place, never
written), runs the load and returns the job's result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.operators import checks as C
from shelfkit.operators.keys import first_rows
from shelfkit.operators.load import load, new_members
from shelfkit.plans.sql_text import ELIGIBLE_SQL
from shelfkit.plans.validation import STAGING_QUARANTINE_SQL
from shelfkit.session import work_dir
from shelfkit.sources.tables import Catalog
from shelfkit.sources.targets import REJECTS_TABLE, TableStore
from shelfkit.spec import BOOKS, STAGING, Model, declared_columns


def seeded_store(spark: SparkSession, base: str, label: str, model: Model = BOOKS,
                 on_written=None) -> TableStore:
    """A new store in the shared work folder over the stored targets of ``base``.

    The stored tables are read in place as the store's base layer and never
    written; the run's appends go to the new folder.
    """
    cat = Catalog(spark, base)
    bases = {t: cat.path(f"stored_{t}") for t in model.table_names}
    return TableStore(spark, work_dir(spark, label), model, on_written, base_tables=bases)


def normalize_and_load(spark: SparkSession, base: str) -> DataFrame:
    """Incremental load of the staging table into the six targets; rows added per table."""
    store = seeded_store(spark, base, "load")
    return load(Catalog(spark, base).staged(), store).report(spark)


def repeat_load_noop(spark: SparkSession, base: str) -> DataFrame:
    """Run the incremental load twice on the same rows; the second report (all zero)."""
    store = seeded_store(spark, base, "repeat")
    staged = Catalog(spark, base).staged()
    load(staged, store)
    return load(staged, store).report(spark)


class RunStopped(RuntimeError):
    """A recovery drill has stopped the run."""


class StopAfterWrite:
    """Stop a run once, right after ``table`` has been written for the
    ``occurrence``-th time: a recovery drill between two table writes."""

    def __init__(self, table: str, occurrence: int = 1):
        self.table = table
        self.left = occurrence

    @property
    def fired(self) -> bool:
        return self.left <= 0

    def __call__(self, table: str, rows: int) -> None:
        if table == self.table and not self.fired:
            self.left -= 1
            if self.fired:
                raise RunStopped(f"run stopped after writing {table}")


def interrupted_load(staged: DataFrame, store: TableStore) -> None:
    """A full load that stops between the dimensions and the books, then a second one."""
    store.on_written = StopAfterWrite(store.model.dimensions[-1].name)
    try:
        load(staged, store)
    except RunStopped:
        store.on_written = None
        load(staged, store)


def recover_partial_load(spark: SparkSession, base: str) -> DataFrame:
    """Stop a load after the dimensions are written, rerun it to the end, and
    report each target's final row count."""
    store = seeded_store(spark, base, "recover")
    interrupted_load(Catalog(spark, base).staged(), store)
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in BOOKS.table_names]
    return reduce(lambda a, b: a.unionByName(b), parts)


def books_with_ids(store: TableStore) -> DataFrame:
    ids = [F.col(d.id_col).cast("int") for d in BOOKS.entity.references]
    return store.read("book").select("sku", "title", "sale_price", *ids)


def initial_load(spark: SparkSession, base: str) -> DataFrame:
    """First load into six empty targets; the book target with ids from 1."""
    store = TableStore(spark, work_dir(spark, "initial"), BOOKS)
    store.create_all()
    load(Catalog(spark, base).staged(), store)
    return books_with_ids(store)


def declare_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the staging table and the six targets, land the staged rows that fit
    (the others go to a rejects table), and report every declared column with the
    number of its values.  The same declarations give the database's DDL."""
    store = TableStore(spark, work_dir(spark, "declared"), BOOKS)
    store.declare(STAGING, BOOKS.staging)
    store.declare(REJECTS_TABLE, BOOKS.rejects)
    store.create_all()
    staged = Catalog(spark, base).staged()
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > BOOKS.max_units, F.lit(False)) for c in BOOKS.bounded])
    _, landed = store.append(STAGING, staged.where(~too_long))
    store.append(REJECTS_TABLE, staged.where(too_long).withColumn("reason", F.lit("too_long")))
    filled = landed.agg(*[F.count(c).alias(c) for c in landed.columns]).first()
    rows = [(table, c.name, i, c.data_type, c.max_length, c.is_key, c.parent,
             filled[c.name] if table == STAGING else 0)
            for table in [STAGING, *BOOKS.table_names] for i, c in enumerate(declared_columns(BOOKS, table), 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "max_length int, is_key boolean, parent_table string, filled bigint")


def extend_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """New members of the four dimensions with ids after the largest in use."""
    store = seeded_store(spark, base, "extend")
    return new_members(C.eligible(Catalog(spark, base).staged()), store, list(BOOKS.dimensions))


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """The staged books to append (SKUs the book target lacks, first row wins),
    appended to a copy of the book target after its dimensions are extended."""
    store = seeded_store(spark, base, "insert")
    staged = Catalog(spark, base).staged()
    result = load(staged, store, tables=[d.name for d in BOOKS.dimensions] + ["book"])
    winners = first_rows(C.eligible(staged), "sku").select("sku", "src_seq", "title", "sale_price")
    return winners.join(result.added["book"].select("sku"), "sku", "left_semi")


def new_book_authors(spark: SparkSession, base: str) -> DataFrame:
    """The book-author links to append once the author dimension is extended."""
    store = seeded_store(spark, base, "links")
    result = load(Catalog(spark, base).staged(), store)
    return result.added["book_author"].select("sku", F.col("author_id").cast("long"))


# Column, id, name and the stored table that refers to the id.
_DIMS = [("author", "author_id", "author_name", "stored_book_author"),
         ("publisher", "publisher_id", "publisher_name", "stored_book"),
         ("supplier", "supplier_id", "supplier_name", "stored_book"),
         ("category", "category_id", "category_name", "stored_book")]


def _new_members_sql(col: str, id_col: str, name_col: str, referrer: str) -> str:
    return f"""
SELECT '{col}' AS dimension,
  CAST((SELECT coalesce(max({id_col}), 0)
        FROM (SELECT {id_col} FROM stored_{col} UNION ALL SELECT {id_col} FROM {referrer}) ids)
       + row_number() OVER (ORDER BY first_seq) AS BIGINT) AS member_id,
  {col} AS member_name
FROM (SELECT {col}, min(src_seq) AS first_seq FROM elig GROUP BY {col}) m
WHERE NOT EXISTS (SELECT 1 FROM stored_{col} s WHERE s.{name_col} IS NOT DISTINCT FROM m.{col})"""


EXTEND_DIMENSIONS_SQL = f"WITH elig AS ({ELIGIBLE_SQL}) " + " UNION ALL ".join(
    _new_members_sql(*d) for d in _DIMS)

INSERT_IF_ABSENT_SQL = f"""
WITH elig AS ({ELIGIBLE_SQL}),
w AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY src_seq) AS rn FROM elig WHERE sku IS NOT NULL)
SELECT sku, src_seq, title, sale_price FROM w
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_book b WHERE b.sku = w.sku)
"""

_LINKS_CTE = f"""
elig AS ({ELIGIBLE_SQL}),
new_auth AS ({_new_members_sql(*_DIMS[0])}),
ids AS (SELECT author_name AS author, min(author_id) AS author_id FROM stored_author GROUP BY author_name
        UNION ALL SELECT member_name, member_id FROM new_auth),
pairs AS (SELECT DISTINCT e.sku, ids.author_id FROM elig e JOIN ids ON e.author IS NOT DISTINCT FROM ids.author
          WHERE e.sku IS NOT NULL),
links AS (SELECT sku, author_id FROM pairs p WHERE NOT EXISTS (
          SELECT 1 FROM stored_book_author l WHERE l.sku = p.sku AND l.author_id = p.author_id))
"""

NEW_BOOK_AUTHORS_SQL = f"WITH {_LINKS_CTE} SELECT sku, author_id FROM links"

_ADDED_SQL = f"""
WITH {_LINKS_CTE},
dims AS ({" UNION ALL ".join(_new_members_sql(*d) for d in _DIMS)}),
added AS (
  SELECT dimension AS table_name, count(*) AS n FROM dims GROUP BY dimension
  UNION ALL SELECT 'book', count(DISTINCT sku) FROM elig e
    WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_book b WHERE b.sku = e.sku)
  UNION ALL SELECT 'book_author', count(*) FROM links),
names AS (SELECT * FROM (VALUES ('author'), ('publisher'), ('supplier'), ('category'), ('book'),
          ('book_author')) t(table_name))
"""

NORMALIZE_AND_LOAD_SQL = f"""{_ADDED_SQL}
SELECT names.table_name, CAST(coalesce(sum(added.n), 0) AS BIGINT) AS rows_added
FROM names LEFT JOIN added ON names.table_name = added.table_name GROUP BY names.table_name
"""

RECOVER_PARTIAL_LOAD_SQL = f"""{_ADDED_SQL},
stored AS (SELECT 'author' AS table_name, count(*) AS n FROM stored_author
  UNION ALL SELECT 'publisher', count(*) FROM stored_publisher
  UNION ALL SELECT 'supplier', count(*) FROM stored_supplier
  UNION ALL SELECT 'category', count(*) FROM stored_category
  UNION ALL SELECT 'book', count(*) FROM stored_book
  UNION ALL SELECT 'book_author', count(*) FROM stored_book_author)
SELECT names.table_name,
  CAST((SELECT n FROM stored s WHERE s.table_name = names.table_name)
       + coalesce((SELECT sum(n) FROM added a WHERE a.table_name = names.table_name), 0) AS BIGINT) AS row_count
FROM names
"""

REPEAT_LOAD_NOOP_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS rows_added
FROM (VALUES ('author'), ('publisher'), ('supplier'), ('category'), ('book'), ('book_author')) t(table_name)
"""


def _first_load_dim_sql(col: str, id_col: str) -> str:
    return (f"SELECT {col}, CAST(row_number() OVER (ORDER BY min(src_seq)) AS INTEGER) AS {id_col} "
            f"FROM elig GROUP BY {col}")


INITIAL_LOAD_SQL = f"""
WITH elig AS ({ELIGIBLE_SQL}),
w AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY src_seq) AS rn FROM elig WHERE sku IS NOT NULL),
pub AS ({_first_load_dim_sql("publisher", "publisher_id")}),
sup AS ({_first_load_dim_sql("supplier", "supplier_id")}),
cat AS ({_first_load_dim_sql("category", "category_id")})
SELECT w.sku, w.title, w.sale_price, pub.publisher_id, sup.supplier_id, cat.category_id
FROM w LEFT JOIN pub ON w.publisher IS NOT DISTINCT FROM pub.publisher
LEFT JOIN sup ON w.supplier IS NOT DISTINCT FROM sup.supplier
LEFT JOIN cat ON w.category IS NOT DISTINCT FROM cat.category
WHERE w.rn = 1
"""


def load_rejects_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows an incremental load rejects, per reason: a monitor of a landing's
    quality (over-long strings, missing and repeated keys)."""
    verdicts = C.quarantine(Catalog(spark, base).staged())
    return verdicts.where(F.col("status") == C.REJECTED).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


LOAD_REJECTS_REPORT_SQL = f"""
WITH v AS ({STAGING_QUARANTINE_SQL})
SELECT reason, count(*) AS rows FROM v WHERE status = 'rejected' GROUP BY reason
"""
