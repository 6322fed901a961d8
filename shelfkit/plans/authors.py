"""Jobs on the persons behind author names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.functions.text import fold_name
from shelfkit.operators.keys import number_rows
from shelfkit.operators.similar_names import misspelled_members
from shelfkit.session import materialize, work_dir
from shelfkit.sources.tables import Catalog
from shelfkit.sources.targets import TableStore
from shelfkit.spec import BOOK_AUTHOR

# Names in one author string stand between commas, or hyphens with white space around them.
BETWEEN_NAMES = r",|(?<=\p{IsWhite_Space})-(?=\p{IsWhite_Space})"


def match_misspelled_authors(spark: SparkSession, base: str) -> DataFrame:
    """Staged authors that are new only because of a typing error, with the stored
    authors that each may stand for."""
    cat = Catalog(spark, base)
    return misspelled_members(cat.staged(), cat.stored("author"), "author", "author_id", "author_name")


def link_persons(staged: DataFrame, store: TableStore) -> None:
    """Write the author dimension with one person per member, and the books' links to it.

    Names whose folded forms are equal are one person, called as first written.
    Members are numbered by first appearance.  A NULL author, or one without a name,
    is the member without a name.
    """
    spaced = F.transform(F.split("author", BETWEEN_NAMES), lambda part: F.trim(
        F.regexp_replace(part, r"\p{IsWhite_Space}+", " ")))
    names = F.filter(spaced, lambda part: part != "")
    named = materialize(staged.select("src_seq", "sku", F.posexplode_outer(
        F.when(F.size(names) > 0, names)).alias("place", "name")))
    spellings = named.groupBy("name").agg(F.min(F.struct("src_seq", "place")).alias("first")).withColumn(
        "person", fold_name("name"))
    persons = spellings.groupBy("person").agg(F.min(F.struct("first", "name")).alias("_as"))
    members = materialize(number_rows(persons.select(
        "person", F.col("_as.name").alias("author_name"), "_as.first.*"), ["src_seq", "place"], "author_id"))
    ids = spellings.join(members, spellings["person"].eqNullSafe(members["person"])).select(
        F.col("name").alias("_name"), "author_id")
    links = named.where(F.col("sku").isNotNull()).select("sku", "name").distinct().join(
        ids, F.col("name").eqNullSafe(F.col("_name"))).select("sku", "author_id").distinct()
    store.append(BOOK_AUTHOR.dimension.name, members)
    store.append(BOOK_AUTHOR.name, links)


def split_authors(spark: SparkSession, base: str) -> DataFrame:
    """Every book's persons, one row each, where an author string may name several."""
    store = TableStore(spark, work_dir(spark, "persons"))
    store.create_all()
    link_persons(Catalog(spark, base).staged(), store)
    return store.read(BOOK_AUTHOR.name).join(store.read(BOOK_AUTHOR.dimension.name), "author_id").select(
        "sku", F.col("author_id").cast("int"), "author_name")
