"""Ranges of a key that hold about as many rows each, however uneven its values are.

A database extract reads a table with one query per range.  Ranges of equal width give
one reader most of the rows where numbers are sparse in places; these are cut at
quantiles instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The quantiles' error is at most the number of rows divided by this.
ACCURACY = 10_000

Range = tuple[int | None, int | None]


def equal_depth_ranges(rows: DataFrame, key: str, count: int) -> list[Range]:
    """``count`` ranges of the unique, whole-numbered ``key``, from a lower limit up to but without
    an upper one.  The outer two are open, so later rows fall in a range, too."""
    shares = [i / count for i in range(1, count)]
    borders = rows.select(F.approx_percentile(key, shares, ACCURACY)).first()[0] if shares else []
    borders = [None, *(borders or [0] * len(shares)), None]
    return list(zip(borders, borders[1:], strict=False))


def predicate(key: str, limits: Range) -> str:
    """The condition of a range in SQL, for :func:`~shelfkit.sources.tables.read_jdbc` or a filter."""
    lower, upper = limits
    parts = [f"{key} >= {lower}"] * (lower is not None) + [f"{key} < {upper}"] * (upper is not None)
    return " AND ".join(parts) or "1 = 1"


def read_by_range(rows: DataFrame, key: str, ranges: list[Range]) -> DataFrame:
    """The rows through one filtered scan per range, with ``range_no`` from 1."""
    return reduce(DataFrame.unionByName, (rows.where(predicate(key, limits)).withColumn("range_no", F.lit(number))
                                          for number, limits in enumerate(ranges, 1)))
