"""Spelling variants: words one edit apart, each led to the far more frequent form.

Words are found through a dictionary of grams of varying length.  A gram that many
words hold is not in it; its longer continuations are.  A word has one gram at each
place, the shortest one in the dictionary, so a gram depends on its own characters
alone, and an edit changes only the grams that cover its place.  The most grams that
any single edit covers is the word's bound: of that many grams and one more, a near
word shares at least one.  So the lists of each word's rarest grams suffice.  Words
that meet in a list are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkit.session import Workspace

# Latin letters after A-Z have become a-z.
LETTERS = re.compile("[a-zÀ-ÿ]+")

# Stand before and behind a word, so that its ends have grams of their own.
START, END = "^", "$"

SHORTEST_GRAM = 3

# Words that share a gram before it is continued, at least.
LIST_WORDS = 50

# Grams that the dictionary continues, at most; with more words, more share a gram first.
CONTINUED_GRAMS = 200_000

# Words of one list that a task compares with each other; longer lists are cut into tiles.
TILE_WORDS = 2000

# Distinct words counted in a task before they are passed on.
COUNTED_WORDS = 300_000


def count_words(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """Each word of at least ``min_length`` characters with its occurrences ``n``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            long = {w: n for w, n in found.items() if len(w) >= min_length}
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in pc.ascii_lower(batch.column(0).cast(pa.large_string())):
                found.update(LETTERS.findall(text.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(rows, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def marked(word: Column) -> Column:
    return F.concat(F.lit(START), word, F.lit(END))


def continued_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that too many words hold, with how often they occur.

    Their number is bounded, as each takes a minimum share of all occurrences.
    """
    text = marked(F.col("word"))
    grams = words.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest)), lambda size: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))),
            lambda at: F.substring(text, at, size))))).alias("gram")).groupBy("gram").count()
    letters = words.agg(F.coalesce(F.sum(F.length("word") + 2), F.lit(0))).first()[0]
    least = max(LIST_WORDS, letters * (longest - SHORTEST_GRAM + 1) // CONTINUED_GRAMS)
    return dict(grams.where(F.col("count") > least).collect())


def gram_places(text: str, continued: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """Start and end of the gram at each place of a marked word."""
    found = []
    for start in range(len(text) - SHORTEST_GRAM + 1):
        end, last = start + SHORTEST_GRAM, min(start + longest, len(text))
        while end < last and text[start:end] in continued:
            end += 1
        found.append((start, end))
    return found


def most_affected(places: list[tuple[int, int]]) -> int:
    """The most grams that one inserted, deleted or replaced character can change."""
    return max(sum(start <= at < end for start, end in places) for at in range(places[-1][1]))


def list_keys(word: str, continued: dict[str, int], longest: int) -> list[int]:
    """The lists a word is in.

    A list holds the words with the same gram at the same distance from their start,
    or from their end, as an edit leaves each gram one of the two.  A list that may be
    long is cut: a word is in every tile of its share of the words with the others.
    """
    text = START + word + END
    places = gram_places(text, continued, longest)
    rarest = sorted((continued.get(text[a:b], 0), text[a:b], a) for a, b in places)[:most_affected(places) + 1]
    keys = []
    for held, gram, at in rarest:
        shares = held // TILE_WORDS + 1
        own = xxhash.xxh64_intdigest(word) % shares
        for other in range(shares):
            tile = f"{min(own, other)} {max(own, other)}"
            for place in (f"{at}", f"-{len(text) - at}"):
                keys.append(xxhash.xxh64_intdigest(f"{gram} {place} {tile}") - 2**63)
    return keys


def near_words(words: DataFrame, min_length: int, work: Workspace) -> DataFrame:
    """Each pair of ``words`` exactly one edit apart, in both directions: ``word``, ``near``."""
    longest = min_length - 1
    continued = continued_grams(words, longest)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list_keys(w, continued, longest) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["word", "keys"])

    lists = work.save(words.select("word").mapInArrow(rows, "word string, keys array<long>").select(
        F.explode("keys").alias("key"), "word"))
    others = lists.withColumnRenamed("word", "near")
    pairs = lists.join(others, "key").where(
        (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    pairs = work.save(pairs)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow(forms: DataFrame, work: Workspace) -> DataFrame:
    """``word`` and ``root``, the last form reached from it.  Every round doubles the steps."""
    roots = work.save(forms.select("word", F.col("form").alias("root")))
    while True:
        steps = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = work.save(roots.join(steps, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                   times: int = 5) -> DataFrame:
    """The words of all texts with the form that each is a misspelling of.

    Words are runs of Latin letters with at least ``min_length`` characters and
    ``min_count`` occurrences, A-Z taken as a-z.  Returns per word: ``n`` (occurrences),
    ``n_near`` (words one inserted, deleted or replaced character away), ``form`` (the
    most frequent of these, in case of a tie the first in code-point order, if it has
    ``times`` as many occurrences, else NULL), ``form_n`` and ``root`` (the last form
    reached from form to form; the word itself if it has none).

    Repeated rows count each time.  A NULL or empty text has no words; without words
    the result is empty.  Other columns of ``docs`` are ignored.
    """
    if min_length <= SHORTEST_GRAM + 1 or times < 2:
        raise ValueError(f"words need more than {SHORTEST_GRAM + 1} characters, and forms twice the occurrences")
    with Workspace(docs.sparkSession, "spelling") as work:
        words = work.save(count_words(docs, min_length, text_col).where(F.col("n") >= min_count))
        near = near_words(words, min_length, work).join(words.select(F.col("word").alias("near"), F.col("n").alias("_n")), "near")
        best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                        F.min(F.struct((-F.col("_n")).alias("_less"), "near")).alias("_best"))
        found = work.save(words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(-F.col("_best._less") >= times * F.col("n"), F.col("_best")).alias("_best")).select(
            "word", F.col("_best.near").alias("form"), "n", "n_near", (-F.col("_best._less")).alias("form_n")))
        roots = follow(found.where("form IS NOT NULL"), work)
        return work.keep(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
