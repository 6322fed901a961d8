"""From raw documents to tokens: the stages a training corpus goes through.

Each stage takes the documents its predecessor kept and returns those that go on,
in the columns of ``documents``; the last returns tokens.  Stages are written to
shared storage one by one, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.llm import byte_pair, language, line_quality
from shelfkit.llm.jaccard_join import near_duplicate_groups
from shelfkit.llm.queries import tokenizer_path
from shelfkit.llm.source_mix import mix_sources
from shelfkit.session import broadcast_if_small, materialize, work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repetitive and depleted documents, and boilerplate lines from the rest."""
    return line_quality.clean_documents(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; name the language where it is missing.

    If no document says its language, only texts without letters are dropped.  NULL
    texts go, too; repeated rows stay.
    """
    model = language.learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    told = language.identify(docs.withColumnsRenamed(own), model).where(F.col("lang_pred") != language.UNDETERMINED)
    named = told.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score")
    return named.withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Ids may be missing or stand on several texts, so documents are told apart by id
    and text together; rows that repeat both count once.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = materialize(keyed.groupBy("_row").agg(F.first("doc_id").alias("_id"), F.count(F.lit(1)).alias("_times")))
    groups = near_duplicate_groups(keyed, "_row").select("_row", "component_id").distinct().join(rows, "_row")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("_first")).select("_first._row")
    others = materialize(groups.join(first, "_row", "left_anti").select("_row"))
    left = keyed.join(broadcast_if_small(others), "_row", "left_anti")
    repeated = broadcast_if_small(rows.where("_times > 1").select("_row"))
    return left.join(repeated, "_row", "left_anti").unionByName(
        left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(docs.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words.

    Documents are told apart by id, source and text together.  Rows that repeat all
    three, also without an id, get the copies of all of them together.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    mixed = mix_sources(keyed.select(F.col("_row").alias("doc_id"), "source", "text"))
    copies = materialize(mixed.groupBy(F.col("doc_id").alias("_row")).agg(
        F.sum("copies").cast("int").alias("_copies"), F.count(F.lit(1)).alias("_times")))
    chosen = keyed.join(broadcast_if_small(copies.where("_copies > 0")), "_row")
    once = chosen.where("_times = 1").unionByName(chosen.where("_times > 1").dropDuplicates(["_row"]))
    return once.select(F.inline(F.array_repeat(F.struct(*docs.columns), F.col("_copies"))))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document's text, row by row; a NULL text has none."""
    return byte_pair.encode(docs.select("doc_id", "source", "lang", "text"), tokenizer_path())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_documents),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` in ``folder`` through all stages; return the tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
