"""Column expressions for change events and schemaless documents.

Messages are parsed once into Spark's VARIANT type, which keeps JSON types
(string, number, object, null) so that the rules below can tell a quoted
number from a number and a string from an object, all JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfkit.spec import DOCUMENT_FIELDS, STAGING_SCHEMA

# Wrapper keys of extended-JSON numbers: {"$numberInt": "12"} counts as "12".
NUMBER_WRAPPERS = ("$numberInt", "$numberLong", "$numberDouble")

# A string holding a plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Stands behind a JSON text to show that the parser has read all of it.
END_MARK = "end of the parsed text"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def vtype(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def parse_json(text: Column) -> Column:
    """Parse JSON text to a variant; NULL when the text is not one valid JSON value.

    The parser stops at the end of the first value.  So the text is read as the
    first of two elements of an array; text behind the value, even such that closes
    the array, leaves the mark out of the second place or adds a third element.
    """
    def first_if_whole(pair: Column) -> Column:
        marked = F.try_variant_get(pair, "$[1]", "string") == END_MARK
        return F.when(marked & F.try_variant_get(pair, "$[2]", "variant").isNull(),
                      F.try_variant_get(pair, "$[0]", "variant"))

    return once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))), first_if_whole)


def event_variant(msg_value: Column) -> Column:
    """The change event of a message.

    A message is either an envelope ``{"schema": ..., "payload": "<event>"}``
    whose payload string holds the event, or the bare event itself.
    """
    return once(parse_json(msg_value), lambda outer: F.when(
        F.try_variant_get(outer, "$.payload", "variant").isNotNull(),
        parse_json(string_at(outer, "payload"))).otherwise(outer))


def string_at(v: Column, *keys: str) -> Column:
    """The value at a path when it is a JSON string, else NULL."""
    sub = F.try_variant_get(v, _path(*keys), "variant")
    return F.when(vtype(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def object_at(v: Column, *keys: str) -> Column:
    """The value at a path when it is a JSON object, else NULL."""
    sub = F.try_variant_get(v, _path(*keys), "variant")
    return F.when(is_object(sub), sub)


def as_map(v: Column) -> Column:
    """A JSON object as ``map<string, variant>`` (keys in document order)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def lowered_keys(doc_map: Column) -> Column:
    """The document's keys in lower case, in document order."""
    return F.transform(F.map_keys(doc_map), lambda k: F.lower(k))


def field_ci(doc_map: Column, name: str, lowered: Column | None = None) -> Column:
    """A document field matched ignoring letter case; the exact spelling wins,
    else the first key in document order whose lower case matches.

    Returns the variant value (a JSON null stays a variant null) or SQL NULL
    when no key matches.  ``lowered`` may pass :func:`lowered_keys` computed once.
    """
    lowered = lowered if lowered is not None else lowered_keys(doc_map)
    position = F.array_position(lowered, F.lit(name.lower()))
    loose = F.when(position > 0, F.element_at(F.map_values(doc_map), position.cast("int")))
    return F.when(F.map_contains_key(doc_map, F.lit(name)),
                  F.element_at(doc_map, F.lit(name))).otherwise(loose)


def unwrap_number(v: Column) -> Column:
    """``{"$numberInt": s}`` (or Long, Double) becomes ``s``; anything else stays."""
    inner = [F.try_variant_get(v, _path(k), "variant") for k in NUMBER_WRAPPERS]
    return F.coalesce(*inner, v)


def present(v: Column) -> Column:
    """The field exists and is not JSON null."""
    return v.isNotNull() & (vtype(v) != "VOID")


def to_string(v: Column) -> Column:
    """String columns take JSON strings unchanged; anything else is NULL."""
    return F.when(vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def to_double(v: Column) -> Column:
    """Double columns take JSON numbers and strings holding a plain decimal."""
    t = vtype(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(t.rlike(_NUMERIC_TYPES), F.try_variant_get(v, "$", "double"))
            .when((t == "STRING") & s.rlike(PLAIN_DECIMAL), s.try_cast("double")))


def to_int(v: Column) -> Column:
    """Int columns take the same values as doubles, only when integral and in range."""
    d = to_double(v)
    ok = (d == F.floor(d)) & (d >= -2147483648.0) & (d <= 2147483647.0)
    return F.when(ok, d.cast("long").cast("int"))


def conform_value(v: Column, data_type: str) -> Column:
    conform = {"string": to_string, "double": to_double, "int": to_int}[data_type]
    return once(unwrap_number(v), conform)


def staging_types() -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in STAGING_SCHEMA.fields if f.name != "src_seq"}


def conformed_columns(doc_map: Column, fields: dict[str, str] | None = None,
                      lowered: Column | None = None) -> list[Column]:
    """The staging columns of a document (given as :func:`as_map`), each
    conformed to its declared type."""
    fields = fields or DOCUMENT_FIELDS
    types = staging_types()
    return [conform_value(field_ci(doc_map, fields[c], lowered), types[c]).alias(c) for c in fields]
