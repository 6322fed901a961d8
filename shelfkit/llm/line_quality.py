"""Quality rules: repetition within a text, and lines that many texts of a host share.

Boilerplate (menus, notices, footers) repeats over the documents of a host.
Lines are hashed in a normal form, the distinct texts holding each line are
counted per host, and a line in more than a given share of them is removed from
all but the first.  A document that loses most of its words and has too few left is
rejected.  Exact copies
of a text count once, so copies do not turn a good text into boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkit.llm.word_arrays import HASH_BITS, HASH_MASK, Block, blocks, windows
from shelfkit.session import Workspace, broadcast_if_small

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# Share of a host's distinct texts that may hold a line, and how many always may.
MAX_TEXTS_PERCENT = 5
MAX_TEXTS_PER_LINE = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
# The first byte of each code point inside a word.
_WORD_CHAR = _WORD_BYTE & ((np.arange(256) & 0xC0) != 0x80)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def _keys(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes & HASH_MASK)


def measure(block: Block) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text of a block."""
    n, begin, end = len(block), block.bounds[:-1], block.bounds[1:]
    starts, ends = block.words()
    text = block.text_of(starts)

    line_starts, line_ends = block.lines()
    worded = _sums(_WORD_BYTE[block.data], line_starts, line_ends) > 0
    lines = np.sort(_keys(block.text_of(line_starts), block.exact_hashes(line_starts, line_ends))[worded])
    again = lines[1:][lines[1:] == lines[:-1]] >> np.uint64(HASH_BITS)

    found, at = windows(block.exact_hashes(starts, ends), text, WINDOW_WORDS)
    keys = _keys(text[at], found)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = at[order][np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(at) else at
    steps = np.bincount(repeated, minlength=len(text) + WINDOW_WORDS) - np.bincount(
        repeated + WINDOW_WORDS, minlength=len(text) + WINDOW_WORDS)
    covered = np.cumsum(steps)[:len(text)] > 0
    return [np.bincount(text, minlength=n), _sums(_WORD_CHAR[block.data], begin, end),
            _sums(_SYMBOL[block.data], begin, end), np.bincount(again.astype(np.int64), minlength=n),
            np.bincount(text[covered], minlength=n)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["text"])
        for block in blocks(batch["text"]):
            out = rest.slice(block.first, len(block))
            for name, column in zip(MEASURES, measure(block), strict=True):
                out = out.append_column(name, pa.array(column, pa.int64()))
            yield out


def normal_line(line: Column) -> Column:
    """A line in lower case with single spaces and no spaces around it."""
    return F.trim(F.regexp_replace(F.lower(line), "[ \\t\\x0B\\f\\r]+", " "))


def _text_lines(text: Column) -> Column:
    """``(line, words)`` of each line: the hash of its normal form and its words."""
    def entry(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("line"), F.when(line == "", 0).otherwise(
            F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"))
    return F.transform(F.transform(F.split(text, "\n"), normal_line), entry)


def shared_lines(docs: DataFrame, work: Workspace, max_texts: int = MAX_TEXTS_PER_LINE) -> DataFrame:
    """``(host, text_id, lines, lost_words)`` of each text that loses lines.

    ``docs`` has ``doc_id``, ``host``, ``text_id`` and ``text``.  A line is removed
    if it stands in more than ``MAX_TEXTS_PERCENT`` of a host's texts and in more than
    ``max_texts``.  Blank lines are never counted or removed.
    """
    lines = work.save(
        docs.select("host", "text_id", "doc_id", F.posexplode(_text_lines(F.col("text"))).alias("place", "at"))
        .where("at.words > 0").groupBy("host", "text_id", "place")
        .agg(F.min("doc_id").alias("doc_id"), F.first("at.line").alias("line"), F.first("at.words").alias("words")))
    holders = lines.groupBy("host", "line", "text_id").agg(F.min("doc_id").alias("doc_id"))
    sizes = work.save(lines.select("host", "text_id").distinct().groupBy(F.col("host").alias("in_host")).agg(
        F.count(F.lit(1)).alias("host_texts")))
    shared = holders.groupBy(F.col("host").alias("of_host"), F.col("line").alias("of_line")).agg(
        F.count(F.lit(1)).alias("texts"),
        F.min(F.struct("doc_id", "text_id")).alias("first")).where(F.col("texts") > max_texts)
    frequent = shared.join(broadcast_if_small(sizes), F.col("of_host").eqNullSafe(F.col("in_host"))).where(
        100 * F.col("texts") > MAX_TEXTS_PERCENT * F.col("host_texts"))
    return (lines.join(frequent, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line")))
            .where("text_id != first.text_id").groupBy("host", "text_id")
            .agg(F.collect_set("line").alias("lines"), F.sum("words").alias("lost_words")))


def _hosted(docs: DataFrame, host_col: str) -> DataFrame:
    return docs.select("doc_id", F.col(host_col).alias("host"), F.xxhash64("text").alias("text_id"), "text")


def _with_losses(df: DataFrame, losses: DataFrame) -> DataFrame:
    losses = losses.withColumnsRenamed({"host": "_host", "text_id": "_text"})
    return df.join(losses, F.col("host").eqNullSafe(F.col("_host")) & (F.col("text_id") == F.col("_text")),
                   "left").drop("_host", "_text")


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _kept() -> Column:
    lost = F.coalesce("lost_words", F.lit(0))
    left = F.col("n_words") - lost
    return ~_base_failed() & ((left >= MIN_WORDS) | (left >= lost))


def judge_documents(docs: DataFrame, host_col: str = "source", max_texts: int = MAX_TEXTS_PER_LINE) -> DataFrame:
    """``doc_id``, the measures, ``lost_words``, ``base_failed`` and ``kept`` per row.

    ``docs`` needs ``doc_id``, ``text`` and the host column; others are ignored.  A
    NULL text has no words and fails.  A NULL host is a host like others.
    """
    given = _hosted(docs, host_col)
    kinds = ", ".join(f"{m} long" for m in MEASURES)
    with Workspace(docs.sparkSession, "line-quality") as work:
        losses = work.save(shared_lines(given, work, max_texts).drop("lines"))
        measured = given.mapInArrow(_measured, f"doc_id long, host string, text_id long, {kinds}")
        return work.keep(_with_losses(measured, broadcast_if_small(losses)).select(
            "doc_id", *MEASURES, F.coalesce("lost_words", F.lit(0)).alias("lost_words"),
            _base_failed().alias("base_failed"), _kept().alias("kept")))


def clean_documents(docs: DataFrame, host_col: str = "source", max_texts: int = MAX_TEXTS_PER_LINE) -> DataFrame:
    """The documents that pass, without the removed lines, in their own columns.

    ``n_chars``, where there is one, follows the text.  Other columns come through as
    they are, whatever their names.  Rows with equal hosts and texts fare alike, with
    or without an id; a NULL text is rejected.
    """
    given = _hosted(docs, host_col)
    kinds = ", ".join(f"{m} long" for m in MEASURES)
    with Workspace(docs.sparkSession, "line-quality") as work:
        losses = work.save(shared_lines(given, work, max_texts))
        measured = given.mapInArrow(_measured, f"doc_id long, host string, text_id long, {kinds}")
        changes = work.keep(
            _with_losses(measured, losses).where(~_kept() | F.col("lines").isNotNull())
            .groupBy("host", "text_id").agg(F.first("lines").alias("lines"), F.first(~_kept()).alias("rejected")))
    known = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"), "text",
                        F.col(host_col).alias("host"), F.xxhash64("text").alias("text_id"))
    passed = _with_losses(known, broadcast_if_small(changes)).where("not coalesce(rejected, false)")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(
        "lines", F.xxhash64(normal_line(line)))), "\n")
    changed = {"text": left}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(left).cast(docs.schema["n_chars"].dataType)
    own = {c: F.col("_document")[c] for c in docs.columns}
    return passed.select([F.when(F.col("lines").isNotNull(), changed[c]).otherwise(value).alias(c) if c in changed
                          else value.alias(c) for c, value in own.items()])
