"""String measures and name folding used by checks and reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf16_units(col: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts twice).

    This is how a Unicode ``NVARCHAR(n)`` column measures strings.  It is
    computed JVM-side by encoding to UTF-16LE and halving the byte count.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def code_points(col: Column | str) -> Column:
    """Number of Unicode code points (Spark's ``length`` on strings)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c).cast("int")


def is_blank(col: Column | str) -> Column:
    """True when a string is empty or holds only spaces, tabs and line breaks."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^[ \\t\\r\\n]*$")


def _fold(value):
    if not isinstance(value, str):
        return value
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


@F.pandas_udf(T.StringType())
def _fold_names(values: pd.Series) -> pd.Series:
    return values.map(_fold)


def fold_name(col: Column | str) -> Column:
    """Folded form of a name: Unicode NFC, trimmed, inner white space runs made
    one space, then lower-cased.  Two names with the same folded form differ
    only in case, spacing or Unicode composition.  Spark has no built-in NFC,
    so this is a vectorized (Arrow) UDF; callers apply it to distinct names."""
    c = F.col(col) if isinstance(col, str) else col
    return _fold_names(c)


def fold_sku(col: Column | str) -> Column:
    """Key as a case-insensitive, trailing-space-insensitive target compares it:
    trailing spaces removed, lower-cased; leading spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))
