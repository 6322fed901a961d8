"""Distinct members, gapless surrogate keys, key lookups and anti-joins.

Surrogate keys number members 1..N in order of first appearance.  A global
``row_number`` would move every member into one task, so :func:`number_rows`
sorts rows into ranges, numbers each range in its own task and adds the number
of rows in the ranges before it, from a small broadcast table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkit.session import materialize

# The most rows, or parts of rows, that join_chosen broadcasts, and the bits of its
# bitmap, which takes 8 MB.
BROADCAST_ROWS = 200_000
BITMAP_BITS = 1 << 26


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition matching each column pair exactly, NULL matching NULL.

    ``<=>`` stays an equi-join, so Spark can still hash- or sort-partition it.
    """
    conds = [left[a].eqNullSafe(right[b]) for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)


def first_seen(df: DataFrame, col: str, order_col: str = "src_seq",
               first_col: str = "first_seq", count_col: str | None = None) -> DataFrame:
    """Distinct values of ``col`` (NULL is one value) with their smallest order value.

    A plain aggregate, so each map task combines its rows first and a value
    held by a large share of the rows cannot overload one reducer.
    """
    aggs = [F.min(order_col).alias(first_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(col).agg(*aggs)


def first_seen_many(df: DataFrame, cols: list[str], order_col: str = "src_seq") -> DataFrame:
    """First appearance of the values of several columns in one pass:
    ``(_column, _value, first_seq)``.

    The columns are unpivoted with ``stack`` and aggregated together, so the
    input is scanned and shuffled once for all of them.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long_form = df.select(order_col, F.expr(f"stack({len(cols)}, {pairs}) as (_column, _value)"))
    return long_form.groupBy("_column", "_value").agg(F.min(order_col).alias("first_seq"))


def dense_number(df: DataFrame, order_col: str, id_col: str, offset: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = offset + 1..N in increasing ``order_col`` (values unique)."""
    return number_rows(df, [order_col], id_col, partitions).withColumn(id_col, F.col(id_col) + F.lit(offset))


def number_members(df: DataFrame, cols: list[str], order_col: str = "src_seq") -> DataFrame:
    """Number the distinct values of each column 1..N by first appearance:
    ``(_column, _value, first_seq, _rank)``, all columns in one pass over ``df``."""
    return number_rows(first_seen_many(df, cols, order_col), ["first_seq"], "_rank", group_col="_column")


def smallest_id_per_name(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One id per name: the smallest, for dimensions whose names repeat."""
    return dim.groupBy(name_col).agg(F.min(id_col).alias(id_col))


def lookup(df: DataFrame, col: str, dim: DataFrame, id_col: str, name_col: str,
           out_col: str | None = None) -> DataFrame:
    """Replace-by-id lookup keeping every row: ``df.col`` matched to ``dim.name_col``
    exactly and NULL-safely; the smallest id when names repeat, NULL when none."""
    ids = smallest_id_per_name(dim, id_col, name_col).withColumnRenamed(name_col, "_lk_name")
    ids = ids.withColumnRenamed(id_col, "_lk_id")
    joined = df.join(ids, df[col].eqNullSafe(ids["_lk_name"]), "left")
    return joined.drop("_lk_name").withColumnRenamed("_lk_id", out_col or id_col)


def anti_join(df: DataFrame, existing: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``existing`` (NULL-safe).

    Duplicates in ``df`` are kept.  Only the key columns of ``existing`` are
    read, so a Parquet target is scanned for those columns alone.
    """
    keys = existing.select([F.col(b).alias(f"_ex_{i}") for i, (_, b) in enumerate(pairs)])
    cond = reduce(lambda x, y: x & y,
                  [df[a].eqNullSafe(keys[f"_ex_{i}"]) for i, (a, _) in enumerate(pairs)])
    return df.join(keys, cond, "left_anti")


def first_rows(df: DataFrame, key: str, order_col: str = "src_seq") -> DataFrame:
    """For each non-NULL ``key``, the row with the smallest ``order_col``.

    The winners are found with a combining aggregate and then selected with a
    semi-join on the unique ``order_col``, so a key held by many rows is never
    gathered in one task.
    """
    keyed = df.where(F.col(key).isNotNull())
    winners = keyed.groupBy(key).agg(F.min(order_col).alias("_win"))
    return keyed.join(winners.select("_win"), keyed[order_col] == winners["_win"], "left_semi")


def last_rows(df: DataFrame, key: str, order_col: str = "src_seq") -> DataFrame:
    """For each non-NULL ``key``, the row with the largest ``order_col``."""
    keyed = df.where(F.col(key).isNotNull())
    winners = keyed.groupBy(key).agg(F.max(order_col).alias("_win"))
    return keyed.join(winners.select("_win"), keyed[order_col] == winners["_win"], "left_semi")


def number_rows(df: DataFrame, order_cols: list[str], out_col: str, partitions: int | None = None,
                group_col: str | None = None) -> DataFrame:
    """Number all rows 1..N in ``order_cols`` order, ties (even many identical
    rows) broken arbitrarily, without putting any group in one task.  With
    ``group_col`` (never NULL) each of its values is numbered from 1.

    Rows get a unique tiebreaker, are range-partitioned on the order plus the
    tiebreaker (so a value held by many rows spreads over several ranges),
    sorted within each range and checkpointed.  The position inside a range
    comes from ``monotonically_increasing_id``; the offset from the row counts
    of the ranges before it.  That table has a row per range and group, at most
    their sum, as ranges are contiguous.  ``partitions`` is the number of
    ranges, by default one per core of the cluster.
    """
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    groups = [group_col] if group_col else []
    order = [F.col(c) for c in groups + order_cols] + [F.col("_tie")]
    ranged = materialize(df.withColumn("_tie", F.monotonically_increasing_id())
                         .repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33))
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (ranged.join(F.broadcast(offsets), ["_part", *groups])
            .withColumn(out_col, F.col("_start") + F.col("_mid") - F.col("_first") + F.lit(1))
            .drop("_tie", "_mid", "_part", "_first", "_start"))


def possible_matches(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``chosen``, and a few others whose key only has the
    same place in a bitmap.  The bitmap has a fixed size, however many keys are chosen."""
    place = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    bitmap = chosen.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmap), (F.bitmap_bucket_number(place) == F.col("_bucket"))
                     & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def join_chosen(rows: DataFrame, chosen: DataFrame, key: str, parts: Column | None = None) -> DataFrame:
    """Join a large table with an already written one that holds some of its keys.

    A small ``chosen`` is broadcast.  Otherwise a bitmap of its keys is, so that only rows
    that may match are shuffled.  What the driver holds is limited either way.  ``parts``
    counts the elements of a row that holds an array.
    """
    total = chosen.agg(F.sum(F.lit(1) if parts is None else parts)).first()[0] or 0
    if total <= BROADCAST_ROWS:
        return rows.join(F.broadcast(chosen), key)
    # A fixed number of partitions, as Spark would merge those that are small before a later step fills them.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return possible_matches(rows, chosen, key).repartition(partitions, key).join(chosen.hint("merge"), key)
