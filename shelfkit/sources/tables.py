"""Batch sources: Parquet tables in a folder, JDBC queries, target key scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfkit.spec import BOOKS, Model

# Schemas of the raw inputs, declared so that no job infers types from data.
FEED_SCHEMA = T.StructType([
    T.StructField("src_seq", T.LongType(), False),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

EXPORT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("doc_json", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])


def stored_schema(model: Model, table: str) -> T.StructType:
    return model.schema_of(table)


class Catalog:
    """Tables of one folder, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def staged(self) -> DataFrame:
        return read_staging(self.spark, self.path("staged_books"))

    def feed(self) -> DataFrame:
        return self.table("book_feed", FEED_SCHEMA)

    def export(self) -> DataFrame:
        return self.table("catalog_export", EXPORT_SCHEMA)

    def stored(self, table: str, model: Model = BOOKS) -> DataFrame:
        """A stored target table: ``stored_<table>`` with the model's schema."""
        return self.table(f"stored_{table}", model.schema_of(table))


def read_staging(spark: SparkSession, path: str, model: Model = BOOKS) -> DataFrame:
    """Read the flat staging table with its declared schema (no inference)."""
    return spark.read.schema(model.staging).parquet(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              schema: T.StructType | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read a table or ``(subquery) alias`` over JDBC, in parallel ranges of a column.

    With ``partition_column`` the read is split into ``num_partitions`` range
    queries of equal width, so no single task pulls the whole table.  Where numbers are
    uneven, pass ``predicates`` (see :mod:`shelfkit.sources.ranges`), one per query.
    Credentials come from ``properties``; nothing has a default.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load() if predicates is None else spark.read.jdbc(
        url, table_or_query, predicates=predicates, properties=properties)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_export_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """A collection export written as JSON lines (one document per line) as
    ``(doc_id, doc_json, exported_at)``.

    Lines are read as text, so documents keep their exact JSON for the same
    conforming rules as the change feed; ``doc_id`` is ``_id.$oid`` and
    ``exported_at`` the export file's modification time.
    """
    lines = (spark.read.text(path).select(F.col("value").alias("doc_json"),
                                          F.col("_metadata.file_modification_time").alias("exported_at"))
             .where(F.length(F.trim("doc_json")) > 0))
    oid = F.try_variant_get(F.try_parse_json(F.col("doc_json")), "$._id['$oid']", "string")
    return lines.select(oid.alias("doc_id"), "doc_json", "exported_at")
