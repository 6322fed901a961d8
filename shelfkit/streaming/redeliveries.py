"""A stream that passes each message on once, though the topic delivers some again.

Only the last days are remembered.  The clock is the latest message time so far; a
message from too long before it can't be judged any more and is set aside.  What a
batch needs of earlier ones is the clock and the messages remembered in cells of
message time, of which it reads those that can still matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkit.operators import changes as CH
from shelfkit.session import materialize, remove_folder
from shelfkit.streaming.microbatch import _run

HOURS = 48
SPAN = HOURS * 3600 * 1_000_000  # microseconds

# Sequence numbers in which one task computes a running maximum.
CLOCK_CHUNK = 65_536

REMEMBERED = "value string, src_seq long, at long, batch long, cell long"
PASSED = "src_seq long, doc_id string, status string"


def with_clock(messages: DataFrame, start: int | None) -> DataFrame:
    """Add ``clock``, the latest time ``at`` of all messages with a smaller ``src_seq``, or
    ``start`` if that is later; NULL for the very first."""
    chunked = messages.withColumn("_chunk", F.floor(F.col("src_seq") / CLOCK_CHUNK))
    own = Window.partitionBy("_chunk").orderBy("src_seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunked.groupBy("_chunk").agg(F.max("at").alias("_most")).select(
        "_chunk", F.max("_most").over(earlier).alias("_before"))
    return chunked.withColumn("_own", F.max("at").over(own)).join(before, "_chunk").withColumn(
        "clock", F.greatest("_own", "_before", F.lit(start).cast("long"))).drop("_chunk", "_own", "_before")


def repeats(new: DataFrame, known: DataFrame) -> DataFrame:
    """The ``src_seq`` of rows in ``new`` that repeat an earlier row of either table: the same
    ``value``, at most :data:`HOURS` away in time.

    Two rows of one cell are always that near.  So only the first of a cell is compared
    with the rows of the cells beside it, and a value repeated many times stays cheap.
    """
    rows = new.select("value", "src_seq", "at", "cell").unionByName(known.select("value", "src_seq", "at", "cell"))
    first = rows.groupBy("value", "cell").agg(F.min(F.struct("src_seq", "at")).alias("_first"))
    within = new.join(first, ["value", "cell"]).where("src_seq > _first.src_seq").select("src_seq")
    beside = first.select("value", "_first.*", F.explode(F.array(F.col("cell") - 1, F.col("cell") + 1)).alias("cell"))
    others = rows.select("value", "cell", F.col("src_seq").alias("_seq"), F.col("at").alias("_at"))
    across = beside.join(others, ["value", "cell"]).where(
        (F.col("_seq") < F.col("src_seq")) & (F.abs(F.col("_at") - F.col("at")) <= SPAN)).select("src_seq")
    return within.unionByName(across).distinct()


def pass_once(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Judge every inserted document of a feed in order of ``src_seq``.  Below ``folder``,
    ``passed`` holds ``src_seq`` and ``doc_id`` by ``status``: new, repeat or late.

    Each batch writes folders of its own, so one that runs again replaces what it wrote.
    """
    spark, last_cells = stream.sparkSession, {}

    def cell(at: Column) -> Column:
        return F.floor(at / SPAN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock = seen = None
        if batch_id:
            clock, seen = spark.read.schema("clock long, seen long").parquet(f"{folder}/clock/{batch_id - 1}").first()
        fresh = batch.where(F.col("src_seq") > F.lit(-2**63 if seen is None else seen))
        times = with_clock(fresh.select("src_seq", F.unix_micros("kafka_ts").alias("at")).distinct(), clock)
        inserts = CH.inserted_documents(CH.decode(fresh)).select(
            "src_seq", "doc_id", F.sha2("msg_value", 256).alias("value")).distinct()
        late = F.coalesce(F.col("at") < F.col("clock") - SPAN, F.lit(False))
        judged = materialize(inserts.join(times, "src_seq").withColumns({"late": late, "cell": cell(F.col("at"))}))
        on_time = judged.where("NOT late")
        oldest = 0 if clock is None else (clock - 2 * SPAN) // SPAN
        on_time.select("value", "src_seq", "at", "cell").write.mode("overwrite").partitionBy("cell").parquet(
            f"{folder}/remembered/batch={batch_id}")
        known = spark.read.schema(REMEMBERED).parquet(f"{folder}/remembered").where(
            (F.col("batch") < batch_id) & (F.col("cell") >= oldest))
        repeated = repeats(on_time, known).withColumn("_again", F.lit(True))
        status = F.when(F.col("late"), "late").when(F.col("_again"), "repeat").otherwise("new")
        judged.join(repeated, "src_seq", "left").select("src_seq", "doc_id", status.alias("status")).write.mode(
            "overwrite").partitionBy("status").parquet(f"{folder}/passed/batch={batch_id}")
        fresh.agg(F.greatest(F.max(F.unix_micros("kafka_ts")), F.lit(clock).cast("long")).alias("clock"),
                  F.coalesce(F.max("src_seq"), F.lit(seen).cast("long")).alias("seen")).write.mode("overwrite").parquet(
            f"{folder}/clock/{batch_id}")
        last_cells[batch_id] = on_time.agg(F.max("cell")).first()[0]
        for old in [b for b, last in last_cells.items() if last is not None and last < oldest]:
            remove_folder(spark, f"{folder}/remembered/batch={old}")
            del last_cells[old]

    _run(stream, handle, checkpoint, "pass_once")
