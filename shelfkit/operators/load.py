"""Incremental loads: append only what the targets do not hold yet.

Rules: names compare exactly with NULL matching NULL; the first write of a
key wins and is never updated; a known book still gains links to new
authors; stored ids are kept and new members continue after the largest id in
use, also one that a stored book or link refers to without a member; repeated keys within a run are resolved by the smallest sequence
number (the others go to the rejects table); an error stops the run before
dependent tables are written, and a rerun converges because every append is
insert-if-absent.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfkit.operators import checks as C
from shelfkit.operators.keys import anti_join, first_rows, first_seen_many, lookup, number_rows
from shelfkit.sources.targets import REJECTS_TABLE, TableStore
from shelfkit.spec import BOOKS, Dimension, Model

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                              T.StructField("rows_added", T.LongType(), False)])


def ids_in_use(store: TableStore, model: Model = BOOKS) -> dict[str, int]:
    """Per dimension, the largest id that a stored member has or a stored book
    or link refers to (0 if none), all read in one job."""
    columns = [(d.name, d.name, d.id_col) for d in model.dimensions]
    columns += [(d.name, model.entity.name, d.id_col) for d in model.entity.references]
    columns += [(br.dimension.name, br.name, br.dimension.id_col) for br in model.bridges]
    ids = reduce(DataFrame.unionByName, [
        store.read(table).select(F.lit(name).alias("_dim"), F.col(col).cast("long").alias("_id"))
        for name, table, col in columns])
    found = {r["_dim"]: r["_max"] for r in ids.groupBy("_dim").agg(F.max("_id").alias("_max")).collect()}
    return {d.name: found.get(d.name) or 0 for d in model.dimensions}


def new_members(eligible: DataFrame, store: TableStore, dims: list[Dimension], order_col: str = "src_seq",
                in_use: dict[str, int] | None = None) -> DataFrame:
    """Values of the dimensions' columns that no stored member has (exact,
    NULL-safe): ``(dimension, member_id, member_name)``.

    Ids continue after the largest one in use, by first appearance.  All
    dimensions share one scan of the rows, one anti-join and one numbering.
    ``in_use`` may pass :func:`ids_in_use` when the caller knows it already.
    """
    in_use = in_use or ids_in_use(store, store.model)
    stored = reduce(DataFrame.unionByName, [
        store.read(d.name).select(F.lit(d.source).alias("_column"), F.col(d.name_col).alias("_value")) for d in dims])
    seen = first_seen_many(eligible, [d.source for d in dims], order_col)
    fresh = anti_join(seen, stored, [("_column", "_column"), ("_value", "_value")])
    numbered = number_rows(fresh, ["first_seq"], "_rank", group_col="_column")
    names = F.create_map(*[F.lit(x) for d in dims for x in (d.source, d.name)])
    starts = F.create_map(*[F.lit(x) for d in dims for x in (d.source, in_use[d.name])])
    return numbered.select(names[F.col("_column")].alias("dimension"),
                           (starts[F.col("_column")] + F.col("_rank")).cast("long").alias("member_id"),
                           F.col("_value").alias("member_name"))


def extend_dimensions(rows: DataFrame, store: TableStore, dims: list[Dimension], order_col: str = "src_seq",
                      in_use: dict[str, int] | None = None) -> dict[str, tuple[int, DataFrame]]:
    """Append the new members of each dimension found in ``rows``; stored ids
    stay.  Returns the count and the appended rows by dimension."""
    fresh = new_members(rows, store, dims, order_col, in_use)
    return {d.name: store.append(d.name, fresh.where(F.col("dimension") == d.name).select(
        F.col("member_id").alias(d.id_col), F.col("member_name").alias(d.name_col))) for d in dims}


def new_entities(eligible: DataFrame, stored: DataFrame, model: Model = BOOKS) -> DataFrame:
    """One row per key the entity table lacks, taken from the key's first
    eligible row (first write wins; later values are ignored).  Rows of known
    keys are dropped first, so an incremental run only shuffles new keys."""
    key = model.entity.key
    unknown = anti_join(eligible.where(F.col(key).isNotNull()), stored, [(key, key)])
    return first_rows(unknown, key, model.order_col)


def resolve_references(rows: DataFrame, dims: dict[str, DataFrame], model: Model = BOOKS) -> DataFrame:
    """Add each foreign key of the entity from the stored dimensions."""
    out = rows
    for ref in model.entity.references:
        out = lookup(out, ref.source, dims[ref.name], ref.id_col, ref.name_col)
    return out


def new_links(eligible: DataFrame, authors: DataFrame, stored_links: DataFrame,
              model: Model = BOOKS) -> DataFrame:
    """Distinct (key, member id) pairs of rows with a key that the link table lacks.

    Pairs are reduced to distinct values before the lookup, so a key or a
    member repeated over many rows is joined once.
    """
    br = model.bridges[0]
    key, dim = br.entity.key, br.dimension
    pairs = eligible.where(F.col(key).isNotNull()).select(key, dim.source).distinct()
    resolved = lookup(pairs, dim.source, authors, dim.id_col, dim.name_col)
    links = resolved.select(key, dim.id_col).distinct()
    return anti_join(links, stored_links, [(key, key), (dim.id_col, dim.id_col)])


@dataclass
class LoadResult:
    """Rows added per table, the rows of each append, and the largest id in use
    per dimension afterwards (for the next load)."""
    counts: dict[str, int]
    added: dict[str, DataFrame] = field(default_factory=dict)
    in_use: dict[str, int] | None = None

    def report(self, spark) -> DataFrame:
        rows = [(t, int(n)) for t, n in self.counts.items()]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


def load(staged: DataFrame, store: TableStore, model: Model = BOOKS,
         tables: list[str] | None = None, in_use: dict[str, int] | None = None) -> LoadResult:
    """Load staged rows into the store's targets: dimensions, then the entity,
    then the links; each append holds only keys the target lacks.

    ``tables`` limits the run to some targets (for example the dimensions
    only).  An empty input stops the run before anything is written.
    ``in_use`` may pass the largest ids that the load before this one returned,
    which saves reading them from the targets.
    """
    wanted = tables or model.table_names
    result = LoadResult({t: 0 for t in model.table_names}, in_use=in_use)
    if staged.isEmpty():
        return result

    key = model.entity.key
    verdicts = C.quarantine(staged, key=key, order_col=model.order_col,
                            columns=list(model.bounded), max_units=model.max_units)
    store.declare(REJECTS_TABLE, model.rejects)
    rejected = C.rejected_rows(staged, verdicts, model.order_col)
    store.append_new(REJECTS_TABLE, rejected, model.order_col, store.key_ranges(staged, model.order_col))

    eligible = C.eligible(staged, list(model.bounded), model.max_units)

    dims = [d for d in model.dimensions if d.name in wanted]
    if dims:
        in_use = in_use or ids_in_use(store, model)
        for name, (n, rows) in extend_dimensions(eligible, store, dims, model.order_col, in_use).items():
            result.counts[name], result.added[name] = n, rows
        result.in_use = {name: top + result.counts[name] for name, top in in_use.items()}

    stored_dims = {d.name: store.read(d.name) for d in model.dimensions}
    ent = model.entity
    if ent.name in wanted:
        books = new_entities(eligible, store.read(ent.name), model)
        books = resolve_references(books, stored_dims, model)
        result.counts[ent.name], result.added[ent.name] = store.append(ent.name, books)

    for br in model.bridges:
        if br.name in wanted:
            links = new_links(eligible, stored_dims[br.dimension.name], store.read(br.name), model)
            result.counts[br.name], result.added[br.name] = store.append(br.name, links)
    return result


def store_rejects(staged: DataFrame, verdicts: DataFrame, store: TableStore, order_col: str = "src_seq") -> int:
    """Write the rejected rows with their reasons to the rejects table, each once: a
    rerun into the same store adds none that it holds.  Returns the rows added."""
    store.declare(REJECTS_TABLE, store.model.rejects)
    ranges = store.key_ranges(staged, order_col) if store.exists(REJECTS_TABLE) else []
    return store.append_new(REJECTS_TABLE, C.rejected_rows(staged, verdicts, order_col), order_col, ranges)
