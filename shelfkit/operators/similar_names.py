"""Names that a typing error sets apart.

Two names at most two edits apart have a text in common that each becomes by
leaving out at most two characters.  So every name is filed under all such texts,
and only names that meet there are compared.  Hardly any two names meet by chance,
however common a surname is.  As a long name has too many such texts, it is cut into
three pieces, of which two edits leave one whole.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfkit.functions.text import fold_name

MAX_EDITS = 2

# Names from this length on are compared by pieces, which then have 16 characters or more.
LONG_NAME = 48


def _number(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\x1f".join(map(str, parts))) - 2**63


def shortened(name: str) -> set[str]:
    """The name without any up to two of its characters."""
    return {"".join(c for i, c in enumerate(name) if i not in left_out)
            for n in range(MAX_EDITS + 1) for left_out in combinations(range(len(name)), min(n, len(name)))}


def pieces(length: int) -> list[tuple[int, int]]:
    """Start and end of the three pieces of a name of this length."""
    ends = [length * i // (MAX_EDITS + 1) for i in range(MAX_EDITS + 2)]
    return list(zip(ends, ends[1:], strict=False))


def known_keys(name: str) -> list[int]:
    """Where a known name is filed."""
    if len(name) < LONG_NAME:
        return [*map(_number, shortened(name))]
    return [_number(len(name), start, name[start:end]) for start, end in pieces(len(name))]


def searched_keys(name: str) -> list[int]:
    """Where to look for names near this one; a piece may have moved by two places."""
    found = set(map(_number, shortened(name))) if len(name) < LONG_NAME + MAX_EDITS else set()
    for length in range(max(LONG_NAME, len(name) - MAX_EDITS), len(name) + MAX_EDITS + 1):
        for start, end in pieces(length):
            found |= {_number(length, start, name[start + by:end + by])
                      for by in range(-MAX_EDITS, MAX_EDITS + 1) if start + by >= 0}
    return list(found)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _known(names: pd.Series) -> pd.Series:
    return names.map(known_keys)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _searched(names: pd.Series) -> pd.Series:
    return names.map(searched_keys)


def near_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a name and a known name at most two edits apart: ``name``, ``known``, ``edits``.

    Both tables have one column of distinct names.  An edit inserts, deletes or
    replaces one character.
    """
    def filed(df: DataFrame, column: str, keys: Column) -> DataFrame:
        return df.toDF(column).where(F.col(column).isNotNull()).select(column, F.explode(keys).alias("_key"))

    met = filed(names, "name", _searched("name")).join(filed(known, "known", _known("known")), "_key")
    edits = F.levenshtein("name", "known", MAX_EDITS)
    return met.select("name", "known").distinct().withColumn("edits", edits).where(F.col("edits") >= 0)


def misspelled_members(staged: DataFrame, stored: DataFrame, name: str, id_col: str, name_col: str) -> DataFrame:
    """Names in ``staged`` that no member of ``stored`` has, each with the members it may
    stand for: the folded ``name``, the member's id and name, ``edits`` and ``staged_rows``.

    Names are compared folded, so case, spacing and Unicode composition don't matter.
    """
    spellings = staged.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_rows"))
    found = spellings.withColumn("_name", fold_name(name)).groupBy("_name").agg(F.sum("_rows").alias("staged_rows"))
    members = stored.where(F.col(name_col).isNotNull()).select(id_col, name_col, fold_name(name_col).alias("_known"))
    known = members.select("_known").distinct()
    new = found.join(known, F.col("_name") == F.col("_known"), "left_anti")
    pairs = near_names(new.select("_name"), known)
    return (pairs.join(members, F.col("known") == F.col("_known")).join(new, F.col("name") == F.col("_name"))
            .select(F.col("_name").alias(name), id_col, name_col, "edits", "staged_rows"))
