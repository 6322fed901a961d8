"""Split flat staging rows into dimensions, the entity table and the bridge.

These build targets from scratch (ids from 1).  :mod:`shelfkit.operators.load`
extends stored targets instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.operators.keys import first_rows, lookup, number_members
from shelfkit.spec import BOOKS, Bridge, Dimension, Entity, Model


def dimensions(staged: DataFrame, dims: list[Dimension], order_col: str = "src_seq") -> dict[str, DataFrame]:
    """Per dimension, every distinct value of its column (NULL included, compared
    exactly) numbered 1..N by first appearance.  All share one scan."""
    numbered = number_members(staged, [d.source for d in dims], order_col)
    return {d.name: numbered.where(F.col("_column") == d.source).select(
        F.col("_rank").alias(d.id_col), F.col("_value").alias(d.name_col)) for d in dims}


def dimension(staged: DataFrame, dim: Dimension, order_col: str = "src_seq") -> DataFrame:
    """One dimension of :func:`dimensions`."""
    return dimensions(staged, [dim], order_col)[dim.name]


def entity(staged: DataFrame, ent: Entity, dims: dict[str, DataFrame],
           order_col: str = "src_seq") -> DataFrame:
    """One row per non-NULL key, taken from its first row, with foreign keys
    resolved against the given dimension tables."""
    winners = first_rows(staged, ent.key, order_col)
    out = winners
    for ref in ent.references:
        out = lookup(out, ref.source, dims[ref.name], ref.id_col, ref.name_col)
    cols = [ent.key, *ent.carried, *[r.id_col for r in ent.references]]
    return out.select(*cols)


def bridge(staged: DataFrame, br: Bridge, dim: DataFrame) -> DataFrame:
    """Distinct (entity key, member id) pairs of rows with a key.

    Pairs are made distinct before the lookup, so the join sees each pair
    once however many rows repeat it.
    """
    key = br.entity.key
    d = br.dimension
    pairs = staged.where(F.col(key).isNotNull()).select(key, d.source).distinct()
    linked = lookup(pairs, d.source, dim, d.id_col, d.name_col)
    return linked.where(F.col(d.id_col).isNotNull()).select(key, d.id_col).distinct()


def normalize(staged: DataFrame, model: Model = BOOKS) -> dict[str, DataFrame]:
    """All targets of a first load, keyed by table name."""
    dims = dimensions(staged, list(model.dimensions), model.order_col)
    out = dict(dims)
    out[model.entity.name] = entity(staged, model.entity, dims, model.order_col)
    for br in model.bridges:
        out[br.name] = bridge(staged, br, dims[br.dimension.name])
    return out
