"""Target tables: a folder of Parquet tables (or JDBC tables) that loads append to.

Appends match columns by name, never by position.  New rows are derived from
the very table they are appended to, so they are computed once and written;
re-evaluating them after the write would find nothing new.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfkit.session import materialize
from shelfkit.spec import BOOKS, Model

# Rows the load rejects, with their reason, live beside the targets.
REJECTS_TABLE = "rejected_rows"


# Sequence numbers per subfolder of a table that is appended to by sequence number.
RANGE_WIDTH = 1_000_000


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in the schema's order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Target tables stored as ``<root>/<table>`` Parquet folders.

    Each append writes its rows once, into a new subfolder of the table, and
    then counts them from the Parquet footers of that subfolder alone.  The
    subfolder is an immutable snapshot of what the append added, so callers
    can keep using it after later appends change the table.  An append that
    adds nothing removes the subfolder it has just written.

    ``base_tables`` maps a table to a read-only Parquet path holding rows
    loaded earlier; reads see those rows plus this store's appends, and the
    base path is never written.  ``on_written(table, rows)`` is called after
    each append; a caller can use it to report progress or to stop a run
    between two writes.  ``range_width`` is the width of the key ranges that
    :meth:`append_new` keeps apart; sparse keys need a larger one.
    """

    def __init__(self, spark: SparkSession, root: str, model: Model = BOOKS,
                 on_written: Callable[[str, int], None] | None = None,
                 base_tables: dict[str, str] | None = None, range_width: int = RANGE_WIDTH):
        self.spark = spark
        self.range_width = range_width
        self.root = root.rstrip("/")
        self.model = model
        self.on_written = on_written
        self.base_tables = dict(base_tables or {})
        self.folders: dict[str, str] = {}
        self.extra_schemas: dict[str, T.StructType] = {}

    def path(self, table: str) -> str:
        return self.folders.get(table, f"{self.root}/{table}")

    def schema(self, table: str) -> T.StructType:
        if table in self.extra_schemas:
            return self.extra_schemas[table]
        return self.model.schema_of(table)

    def declare(self, table: str, schema: T.StructType) -> None:
        """Declare a table outside the model (rejects, staging, ...)."""
        self.extra_schemas[table] = schema

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _path_exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def exists(self, table: str) -> bool:
        return self._path_exists(self.path(table))

    def create(self, table: str) -> None:
        """Create an empty table with its declared schema unless it exists."""
        if not self.exists(table):
            empty = self.spark.createDataFrame([], self.schema(table))
            empty.write.mode("errorifexists").parquet(f"{self.path(table)}/created")

    def create_all(self) -> None:
        for table in self.model.table_names:
            self.create(table)

    def _read_path(self, path: str, table: str) -> DataFrame:
        return (self.spark.read.schema(self.schema(table)).option("recursiveFileLookup", "true")
                .parquet(path))

    def read(self, table: str) -> DataFrame:
        parts = []
        if table in self.base_tables:
            base = self.spark.read.schema(self.schema(table)).parquet(self.base_tables[table])
            parts.append(conform_to(base, self.schema(table)))
        if self.exists(table):
            parts.append(self._read_path(self.path(table), table))
        if not parts:
            return self.spark.createDataFrame([], self.schema(table))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df``, already computed, the whole content of a table.  It is written
        to a new folder that the store reads from then on; older rows stay where they are."""
        path = f"{self.root}/{table}-{uuid.uuid4().hex}"
        conform_to(df, self.schema(table)).write.parquet(path)
        self.base_tables.pop(table, None)
        self.folders[table] = path

    def append(self, table: str, rows: DataFrame) -> tuple[int, DataFrame]:
        """Append ``rows`` by column name; returns the count and the appended rows.

        The rows are counted by the write job itself (an observed metric), so
        no second pass over the data is needed.
        """
        tag = uuid.uuid4().hex
        part = f"{self.path(table)}/append-{tag}"
        observed = Observation(f"append_{tag}")
        (conform_to(rows, self.schema(table)).observe(observed, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").parquet(part))
        added = self._read_path(part, table)
        n = observed.get.get("rows")
        n = added.count() if n is None else int(n)
        if n == 0:
            fs, path = self._fs_path(part)
            fs.delete(path, True)
            added = self.spark.createDataFrame([], self.schema(table))
        if self.on_written is not None:
            self.on_written(table, n)
        return n, added

    def range_of(self, key: str) -> Column:
        return F.floor(F.col(key) / F.lit(self.range_width))

    def key_ranges(self, rows: DataFrame, key: str) -> list[int]:
        """The ranges that the rows' keys fall in, one number each."""
        return [r[0] for r in rows.select(self.range_of(key)).distinct().collect()]

    def append_new(self, table: str, rows: DataFrame, key: str, ranges: list[int]) -> int:
        """Append the rows whose ``key`` (a sequence number) the table lacks.

        The table is kept in subfolders per range of ``range_width`` keys, and
        only ``ranges``, those that the rows fall in (:meth:`key_ranges`), are
        read.  So the work of a small append doesn't grow with the table.
        """
        tag = f"append_{uuid.uuid4().hex}"
        known = [path for path in (f"{self.path(table)}/key_range={r}" for r in ranges) if self._path_exists(path)]
        if known:
            keys = (self.spark.read.schema(self.schema(table)).option("recursiveFileLookup", "true")
                    .parquet(*known).select(F.col(key).alias("_known")))
            rows = rows.join(keys, F.col(key) == F.col("_known"), "left_anti")
        observed = Observation(tag)
        (conform_to(rows, self.schema(table)).observe(observed, F.count(F.lit(1)).alias("rows"))
         .withColumn("key_range", self.range_of(key)).write.mode("append").partitionBy("key_range")
         .parquet(self.path(table)))
        n = int(observed.get.get("rows") or 0)
        if self.on_written is not None:
            self.on_written(table, n)
        return n

    def put_batch(self, table: str, rows: DataFrame, key: str, batch_id: int) -> None:
        """Write the rows of one batch in one job, in place of what it wrote if it ran before."""
        conform_to(rows, self.schema(table)).write.mode("overwrite").parquet(f"{self.path(table)}/batch-{batch_id}")

    def row_count(self, table: str) -> int:
        return self.read(table).count()


class JdbcStore(TableStore):
    """The same store over JDBC tables created in advance with bounded types.

    Reads select only the needed columns (pruned by the JDBC source), and
    appends use ``batchsize`` and ``numPartitions`` for parallel inserts.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict, model: Model = BOOKS,
                 on_written: Callable[[str, int], None] | None = None, write_partitions: int = 8):
        super().__init__(spark, url, model, on_written)
        self.url = url
        self.properties = dict(properties)
        self.write_partitions = write_partitions

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, table, properties=self.properties)
            return True
        except Exception:
            return False

    def create(self, table: str) -> None:
        """Tables are declared in the database beforehand, see ``create_table_sql``."""

    def append_new(self, table: str, rows: DataFrame, key: str, ranges: list[int]) -> int:
        known = self.read(table).where(self.range_of(key).isin(ranges)).select(F.col(key).alias("_known"))
        return self.append(table, rows.join(known, F.col(key) == F.col("_known"), "left_anti"))[0]

    def put_batch(self, table: str, rows: DataFrame, key: str, batch_id: int) -> None:
        self.append_new(table, rows, key, self.key_ranges(rows, key))

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        return conform_to(df, self.schema(table))

    def replace(self, table: str, df: DataFrame) -> None:
        conform_to(df, self.schema(table)).write.mode("overwrite").option(
            "truncate", "true").jdbc(self.url, table, properties=self.properties)

    def append(self, table: str, rows: DataFrame) -> tuple[int, DataFrame]:
        fixed = materialize(rows)
        n = fixed.count()
        if n:
            (conform_to(fixed, self.schema(table)).repartition(self.write_partitions)
             .write.mode("append").option("batchsize", "1000")
             .jdbc(self.url, table, properties=self.properties))
        if self.on_written is not None:
            self.on_written(table, n)
        return n, fixed
