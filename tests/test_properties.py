"""Laws of the keys, checks and loads: independence of partitioning, stable
ids, no dangling references, every input row accounted for."""

from pyspark.sql import functions as F

from shelfkit.operators import checks as C
from shelfkit.operators import normalize as N
from shelfkit.operators.load import load
from shelfkit.plans.loads import seeded_store
from shelfkit.plans.validation import foreign_key_split
from shelfkit.sources.tables import Catalog
from shelfkit.spec import AUTHOR, BOOKS
from tests.conftest import folder, rows_of


def test_ids_do_not_depend_on_partitioning(spark, data_root):
    staged = Catalog(spark, folder(data_root, "odd")).staged()
    one = N.dimension(staged.coalesce(1), AUTHOR)
    many = N.dimension(staged.repartition(13, "title"), AUTHOR)
    assert rows_of(one.collect()) == rows_of(many.collect())


def test_load_keeps_stored_ids_and_adds_no_dangling_reference(spark, data_root):
    base = folder(data_root, "sf0.001")
    cat = Catalog(spark, base)
    store = seeded_store(spark, base, "laws")
    result = load(cat.staged(), store)
    for dim in BOOKS.dimensions:
        stored = rows_of(cat.stored(dim.name).collect())
        after = store.read(dim.name)
        kept = after.join(cat.stored(dim.name).select(dim.id_col), dim.id_col, "left_semi")
        assert rows_of(kept.collect()) == stored
        ids = [r[0] for r in after.select(dim.id_col).collect()]
        assert len(ids) == len(set(ids))
    books = result.added["book"]
    for ref in BOOKS.entity.references:
        dangling = books.where(F.col(ref.id_col).isNotNull()).join(
            store.read(ref.name), ref.id_col, "left_anti")
        assert dangling.count() == 0
        assert books.where(F.col(ref.id_col).isNull()).count() == 0
    links = result.added["book_author"]
    assert links.join(store.read("author"), "author_id", "left_anti").count() == 0
    assert links.join(store.read("book"), "sku", "left_anti").count() == 0


def test_checks_account_for_every_row(spark, data_root):
    base = folder(data_root, "odd")
    staged = Catalog(spark, base).staged()
    verdicts = C.quarantine(staged)
    assert verdicts.count() == staged.count()
    assert verdicts.select("src_seq").distinct().count() == staged.count()
    accepted = verdicts.where(F.col("status") == C.ACCEPTED)
    assert accepted.select("sku").distinct().count() == accepted.count()
    ok, bad = foreign_key_split(spark, base)
    cat = Catalog(spark, base)
    children = 3 * cat.table("stored_book").count() + 2 * cat.table("stored_book_author").count()
    assert ok.count() + bad.count() == children
