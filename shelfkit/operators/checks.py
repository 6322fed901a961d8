"""Integrity checks that a target database would enforce, as DataFrame jobs.

Each check returns the rows it accepts and the rows it rejects with a reason,
and together they account for every input row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.functions.text import code_points, utf16_units
from shelfkit.operators.keys import null_safe_on
from shelfkit.spec import BOUNDED_COLUMNS, MAX_UNITS

ACCEPTED = "accepted"
REJECTED = "rejected"


def primary_key(df: DataFrame, keys: list[str], order_col: str = "src_seq") -> DataFrame:
    """Add ``status`` and ``reason`` per row for a primary key on ``keys``.

    A row with a NULL key column is rejected as ``null_key``; among rows with
    the same key the one with the smallest ``order_col`` is accepted and the
    others are rejected as ``duplicate_key``.  The winner is found with a
    combining aggregate and matched back on ``(keys, order_col)``, which is
    unique, so a key held by many rows does not skew the join.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = df.where(~has_null)
    first = keyed.groupBy(*keys).agg(F.min(order_col).alias("_first"))
    marks = first.select(F.col("_first"), F.lit(True).alias("_is_first"))
    out = df.join(marks, df[order_col] == marks["_first"], "left")
    reason = (F.when(has_null, F.lit("null_key"))
              .when(F.col("_is_first").isNull(), F.lit("duplicate_key")))
    return (out.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED))
                        .otherwise(F.lit(REJECTED)))
            .drop("_first", "_is_first"))


def foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str
                ) -> tuple[DataFrame, DataFrame]:
    """Split child rows into those whose reference has a parent (or is NULL)
    and orphans, returned with ``reason`` = ``orphan``."""
    keys = parent.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull())
    cond = child[child_col] == keys["_parent"]
    orphans = (child.where(F.col(child_col).isNotNull())
               .join(keys, cond, "left_anti")
               .withColumn("reason", F.lit("orphan")))
    accepted = child.join(orphans.select(F.col(child_col).alias("_orphan")).distinct(),
                          child[child_col].eqNullSafe(F.col("_orphan")), "left_anti")
    return accepted, orphans


def too_long(columns: list[str] | None = None, max_units: int = MAX_UNITS):
    """Condition: any bounded column is longer than ``max_units`` UTF-16 units."""
    columns = columns or BOUNDED_COLUMNS
    conds = [F.coalesce(utf16_units(c) > max_units, F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, conds)


def length_violations(df: DataFrame, columns: list[str] | None = None,
                      max_units: int = MAX_UNITS, key: str = "src_seq") -> DataFrame:
    """One row per row and bounded column whose value exceeds ``max_units``.

    Columns are unpivoted with ``stack`` in one pass over the rows; the
    lengths are computed JVM-side.
    """
    columns = columns or BOUNDED_COLUMNS
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long_form = df.select(F.col(key), F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)"))
    measured = long_form.where(F.col("value").isNotNull()).select(
        key, "column_name", utf16_units("value").alias("utf16_units"),
        code_points("value").alias("char_count"))
    return measured.where(F.col("utf16_units") > max_units)


def quarantine(df: DataFrame, key: str = "sku", order_col: str = "src_seq",
               columns: list[str] | None = None, max_units: int = MAX_UNITS) -> DataFrame:
    """Validate each staged row once: ``(order_col, key, status, reason)``.

    Precedence: ``too_long`` (a bounded string over the limit), then
    ``null_key``, then ``duplicate_key`` (a smaller order value holds the same
    key among rows that passed the first two checks).  The verdicts are
    computed on a narrow projection, so the wide rows are never shuffled;
    :func:`rejected_rows` attaches them for the rows that need them.
    """
    flagged = df.select(order_col, key, too_long(columns, max_units).alias("_too_long"))
    rest = flagged.where(~F.col("_too_long")).select(order_col, key)
    checked = primary_key(rest, [key], order_col)
    long_rows = (flagged.where(F.col("_too_long")).select(order_col, key)
                 .withColumn("reason", F.lit("too_long"))
                 .withColumn("status", F.lit(REJECTED)))
    return checked.unionByName(long_rows)


def rejected_rows(df: DataFrame, verdicts: DataFrame, order_col: str = "src_seq") -> DataFrame:
    """The full input rows of the rejected verdicts, with their reason."""
    rejected = verdicts.where(F.col("status") == REJECTED).select(
        F.col(order_col).alias("_rejected"), "reason")
    return df.join(rejected, df[order_col] == rejected["_rejected"]).drop("_rejected")


def eligible(df: DataFrame, columns: list[str] | None = None, max_units: int = MAX_UNITS) -> DataFrame:
    """Rows whose bounded strings all fit the target columns."""
    return df.where(~too_long(columns, max_units))


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first of each key value (NULL keys grouped together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull())
    orphans = child.where(F.col(child_col).isNotNull()).join(
        keys, child[child_col] == keys["_parent"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations"))


__all__ = ["primary_key", "foreign_key", "too_long", "length_violations", "quarantine",
           "rejected_rows", "eligible", "duplicate_count", "orphan_count", "null_safe_on"]
