"""Shared fragments of the SQL statements that state query results.

The statements run on DuckDB as independent checks of the DataFrame jobs.
"""

from __future__ import annotations

from shelfkit.spec import BOUNDED_COLUMNS, MAX_UNITS


def utf16_units_sql(col: str) -> str:
    """UTF-16 length: code points plus one per character outside the BMP."""
    return (f"(length({col}) + length(regexp_replace({col}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))")


TOO_LONG_SQL = " OR ".join(f"coalesce({utf16_units_sql(c)} > {MAX_UNITS}, false)"
                           for c in BOUNDED_COLUMNS)

ELIGIBLE_SQL = f"SELECT * FROM staged_books WHERE NOT ({TOO_LONG_SQL})"
