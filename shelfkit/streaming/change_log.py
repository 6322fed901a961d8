"""A stream that logs every changed value of a document, old and new.

The current-documents table carries each document's state from batch to batch.  A
batch first writes its part of the log, then merges its events into the table.  A
batch that runs again after a stop keeps a part that is complete, and merges only
events that the table doesn't have yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.functions.documents import staging_types
from shelfkit.operators import changes as CH
from shelfkit.operators.history import document_changes
from shelfkit.spec import DOCUMENT_FIELDS
from shelfkit.streaming.microbatch import _run

LOG = """src_seq long, column_name string, doc_id string, changed_at timestamp, old_text string, new_text string,
         old_number double, new_number double"""


def field_changes(decoded: DataFrame, states: DataFrame, columns: dict[str, str]) -> DataFrame:
    """A row for each event and column whose value it changes in a document that exists
    before and after it."""
    # Shuffled, as a large batch holds more documents than a broadcast should.
    ids = CH.well_formed(decoded).select("doc_id").distinct().hint("merge")
    touched = states.join(ids, "doc_id", "left_semi")
    before = touched.withColumn("exported_at", F.timestamp_seconds(F.lit(0)))
    changes = document_changes(decoded, before, columns).where("existed AND exists AND src_seq IS NOT NULL")
    names = F.array(*map(F.lit, columns))
    values = changes.select("src_seq", "doc_id", F.col("at").alias("changed_at"), F.inline(
        F.arrays_zip(names.alias("column_name"), F.col("old"), F.col("new"))).alias("column_name", "old", "new"))
    number = F.col("column_name").isin([c for c in columns if staging_types()[c] != "string"])
    return values.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "src_seq", "column_name", "doc_id", "changed_at",
        *(F.when(~number, F.col(side)).alias(f"{side}_text") for side in ("old", "new")),
        *(F.when(number, F.col(side).try_cast("double")).alias(f"{side}_number") for side in ("old", "new")))


def log_field_changes(stream: DataFrame, export: DataFrame, log: str, table: str, checkpoint: str,
                      columns: dict[str, str] | None = None) -> None:
    """Follow a feed in order of ``src_seq``: append to the folder ``log``, and keep the
    current documents, which start as ``export``, at the path ``table``."""
    spark, columns = stream.sparkSession, columns or DOCUMENT_FIELDS

    def written(folder: str) -> bool:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)

    if not written(f"{table}-started"):
        nothing = spark.createDataFrame([], stream.schema)
        CH.merge_changes(CH.decode(nothing), table, columns, export)
        nothing.write.mode("overwrite").parquet(f"{table}-started")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded, part = CH.decode(batch), f"{log}/batch={batch_id}"
        states = CH.read_states(spark, table)
        if written(part):
            merged = states.select("doc_id", F.col("last_src_seq").alias("_merged"))
            decoded = decoded.join(merged, "doc_id", "left").where(
                F.col("_merged").isNull() | (F.col("src_seq") > F.col("_merged"))).drop("_merged")
        else:
            field_changes(decoded, states, columns).write.mode("overwrite").parquet(part)
        CH.merge_changes(decoded, table, columns)

    _run(stream, handle, checkpoint, "change_log")
