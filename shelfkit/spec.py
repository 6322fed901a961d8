"""Declarative model of the staging table and the six normalized targets.

A :class:`Model` names the flat staging schema, the dimensions drawn from it,
the entity table and the bridge.  Operators take these specs instead of
hard-coding table and column names, so another catalog can reuse them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Name of the staging table where it is declared beside the targets.
STAGING = "staging"

# Flat staging table: the ordering column, then the seventeen cleaned columns.
STAGING_SCHEMA = T.StructType([
    T.StructField("src_seq", T.LongType(), False),
    T.StructField("sku", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("pub_year", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("weight", T.StringType()),
    T.StructField("dimensions", T.StringType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("binding", T.StringType()),
    T.StructField("description", T.StringType()),
])

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields if f.name != "src_seq"]

# Document field names of the crawled product documents, in staging order.
# They are the column names of the upstream staging table and must match the
# documents exactly (letter case aside).
DOCUMENT_FIELDS = {
    "sku": "SKU",
    "title": "Ten_Sach",
    "category": "The_Loai",
    "sale_price": "Gia_Moi",
    "list_price": "Gia_Cu",
    "discount": "Giam_Gia",
    "rating": "Rating",
    "review_count": "Review_Count",
    "supplier": "Ten_NCC",
    "publisher": "Ten_NXB",
    "pub_year": "Nam_XB",
    "author": "Ten_Tac_Gia",
    "weight": "Trong_Luong",
    "dimensions": "Kich_Thuoc",
    "page_count": "So_Trang",
    "binding": "Hinh_Thuc",
    "description": "Mo_Ta",
}

# Target string columns are bounded to this many UTF-16 code units.
MAX_UNITS = 255

# Staging columns that land in bounded target columns (description does not).
BOUNDED_COLUMNS = ["sku", "title", "category", "supplier", "publisher", "pub_year",
                   "author", "weight", "dimensions", "binding"]


@dataclass(frozen=True)
class Dimension:
    """A lookup table of distinct names with an integer surrogate key."""
    name: str            # target table name, e.g. "author"
    source: str          # staging column holding the member name
    id_col: str          # surrogate key column
    name_col: str        # member name column

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(self.id_col, T.LongType(), False),
                             T.StructField(self.name_col, T.StringType())])


@dataclass(frozen=True)
class Entity:
    """The entity table: natural key, carried columns and foreign keys."""
    name: str
    key: str
    carried: tuple[str, ...]
    references: tuple[Dimension, ...]

    @property
    def schema(self) -> T.StructType:
        by_name = {f.name: f for f in STAGING_SCHEMA.fields}
        fields = [T.StructField(self.key, T.StringType(), False)]
        fields += [T.StructField(c, by_name[c].dataType) for c in self.carried]
        fields += [T.StructField(d.id_col, T.LongType()) for d in self.references]
        return T.StructType(fields)


@dataclass(frozen=True)
class Bridge:
    """A many-to-many link between the entity and one dimension."""
    name: str
    entity: Entity
    dimension: Dimension

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(self.entity.key, T.StringType(), False),
                             T.StructField(self.dimension.id_col, T.LongType(), False)])


@dataclass(frozen=True)
class Model:
    """Staging schema plus every target, in load order (parents first)."""
    staging: T.StructType
    order_col: str
    dimensions: tuple[Dimension, ...]
    entity: Entity
    bridges: tuple[Bridge, ...]
    bounded: tuple[str, ...] = field(default=tuple(BOUNDED_COLUMNS))
    max_units: int = MAX_UNITS

    @property
    def rejects(self) -> T.StructType:
        """Staged rows that a load refuses, with the reason."""
        return T.StructType([*self.staging.fields, T.StructField("reason", T.StringType())])

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    @property
    def table_names(self) -> list[str]:
        return ([d.name for d in self.dimensions] + [self.entity.name]
                + [b.name for b in self.bridges])

    def schema_of(self, table: str) -> T.StructType:
        for d in self.dimensions:
            if d.name == table:
                return d.schema
        if table == self.entity.name:
            return self.entity.schema
        for b in self.bridges:
            if b.name == table:
                return b.schema
        raise KeyError(table)


AUTHOR = Dimension("author", "author", "author_id", "author_name")
PUBLISHER = Dimension("publisher", "publisher", "publisher_id", "publisher_name")
SUPPLIER = Dimension("supplier", "supplier", "supplier_id", "supplier_name")
CATEGORY = Dimension("category", "category", "category_id", "category_name")

BOOK = Entity(
    name="book",
    key="sku",
    carried=("title", "sale_price", "list_price", "discount", "rating", "review_count",
             "pub_year", "dimensions", "weight", "page_count", "binding", "description"),
    references=(PUBLISHER, SUPPLIER, CATEGORY),
)

BOOK_AUTHOR = Bridge("book_author", BOOK, AUTHOR)

# The book catalog preset.  Dimensions are listed in the order they are loaded.
BOOKS = Model(
    staging=STAGING_SCHEMA,
    order_col="src_seq",
    dimensions=(AUTHOR, PUBLISHER, SUPPLIER, CATEGORY),
    entity=BOOK,
    bridges=(BOOK_AUTHOR,),
)


@dataclass(frozen=True)
class DeclaredColumn:
    """A column as a database declares it."""
    name: str
    data_type: str
    max_length: int | None
    is_key: bool
    parent: str | None


def declared_columns(model: Model, table: str) -> list[DeclaredColumn]:
    """The columns of the staging table or a target: surrogate keys are ``int``,
    strings bounded except for the description."""
    ids = {d.id_col: d.name for d in model.dimensions}
    if table == STAGING:
        schema, keys, parents = model.staging, [], {}
    elif table == model.entity.name:
        schema, keys = model.entity.schema, [model.entity.key]
        parents = {d.id_col: d.name for d in model.entity.references}
    elif table in [d.name for d in model.dimensions]:
        schema, keys, parents = model.schema_of(table), [model.dimension(table).id_col], {}
    else:
        br = next(b for b in model.bridges if b.name == table)
        schema, keys = br.schema, [br.entity.key, br.dimension.id_col]
        parents = {br.entity.key: br.entity.name, br.dimension.id_col: br.dimension.name}
    names = [*model.bounded, *[d.name_col for d in model.dimensions]]
    return [DeclaredColumn(f.name, "int" if f.name in ids else f.dataType.simpleString(),
                           model.max_units if f.name in names else None, f.name in keys, parents.get(f.name))
            for f in schema.fields]


_SQL_TYPES = {"bigint": "BIGINT", "int": "INT", "double": "FLOAT"}


def create_table_sql(model: Model, table: str, bounded_type: str = "NVARCHAR({n})",
                     text_type: str = "NVARCHAR(MAX)") -> str:
    """``CREATE TABLE`` for the staging table or a target in a database, before the
    first load.  Bounded strings get ``bounded_type`` with the model's limit, others
    ``text_type``; foreign keys point at the dimensions and the entity."""
    columns = declared_columns(model, table)
    lines = []
    for c in columns:
        text = bounded_type.format(n=c.max_length) if c.max_length else text_type
        lines.append(f"  {c.name} {_SQL_TYPES.get(c.data_type, text)}{' NOT NULL' if c.is_key else ''}")
    keys = [c.name for c in columns if c.is_key]
    if keys:
        lines.append(f"  PRIMARY KEY ({', '.join(keys)})")
    lines += [f"  FOREIGN KEY ({c.name}) REFERENCES {c.parent} ({c.name})" for c in columns if c.parent]
    return f"CREATE TABLE {table} (\n" + ",\n".join(lines) + "\n)"
