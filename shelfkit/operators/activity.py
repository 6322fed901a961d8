"""Distinct documents per day, week and month, from small daily summaries.

A summary is a sketch: it estimates how many distinct ids it has taken in, and
sketches of several days or loads unite without counting any id twice.  So each load
adds the summaries of its own messages, and no report reads old messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Two to this power is the number of cells in a sketch: an error of about 0.8%.
SKETCH_BITS = 14

WEEK, MONTH = 7, 30

SUMMARY = "day date, documents binary, last_seq long"


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(folder)


def add_activity(events: DataFrame, folder: str) -> None:
    """Add daily summaries of the events (``src_seq``, ``kafka_ts``, ``doc_id``) behind the
    last one summed up in ``folder``; each load takes later events."""
    last = read_summaries(events.sparkSession, folder).agg(F.max("last_seq")).first()[0]
    new = events if last is None else events.where(F.col("src_seq") > last)
    new.groupBy(F.to_date("kafka_ts").alias("day")).agg(
        F.hll_sketch_agg("doc_id", SKETCH_BITS).alias("documents"), F.max("src_seq").alias("last_seq")
    ).coalesce(1).write.mode("append").parquet(folder)


def activity(summaries: DataFrame) -> DataFrame:
    """For each day with events, the estimated distinct documents of that day and of the
    7 and 30 days that end with it."""
    days = summaries.groupBy("day").agg(F.hll_union_agg("documents").alias("documents"))
    spread = days.select("documents", F.posexplode(F.sequence("day", F.date_add("day", MONTH - 1))).alias("ago", "_day"))

    def distinct(within: int):
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < within, F.col("documents"))))

    counts = spread.groupBy("_day").agg(distinct(1).alias("day_documents"), distinct(WEEK).alias("week_documents"),
                                        distinct(MONTH).alias("month_documents"))
    return days.select("day").join(counts, F.col("day") == F.col("_day")).drop("_day")
