"""Jobs on a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.llm import byte_pair, language, line_quality, prefix_tokens
from shelfkit.llm.archives import read_archives, write_archives
from shelfkit.llm.jaccard_join import near_duplicate_groups
from shelfkit.llm.licences import find_licences
from shelfkit.llm.metric_join import link_vectors
from shelfkit.llm.source_mix import mix_sources
from shelfkit.llm.text_search import search
from shelfkit.llm.url_reputation import Rule, filter_urls
from shelfkit.session import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return find_licences(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of each document, and whether it is worth keeping."""
    return line_quality.judge_documents(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the text they decode to."""
    ids = F.col("token_ids")
    tokens = byte_pair.encode(documents(spark, folder).select("doc_id", "text"), tokenizer_path()).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), ids)
    return byte_pair.decode(tokens, tokenizer_path()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The same with a SentencePiece model; ids are digested as decimal numbers joined by commas."""
    ids, model = F.col("piece_ids"), tokenizer_path(name=PIECE_FILE)
    tokens = prefix_tokens.encode(documents(spark, folder).select("doc_id", "text"), model).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"), ids)
    return prefix_tokens.decode(tokens, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed.  A page of low quality or toxic text counts
    as a bad one for its host."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"))
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), labels, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder).select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    return language.identify(docs, language.learn(docs.where("not held_out")), ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing 80% or more of their five-word shingles."""
    return near_duplicate_groups(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, to find those that contain it."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors at a cosine of 0.9 or more from each other, and the one kept of each group."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def written_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, read back from the archives written of them."""
    archive = work_dir(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archives(manifest, archive, payloads=False).drop("url")
