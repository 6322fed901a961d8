"""Language identification in two steps: the family first, then the language.

Languages of different families differ in most letter sequences, related ones in
few.  One linear support vector machine per family picks the family; within it,
one machine for each pair of languages votes.  A text is described by the
relative frequency of its three-byte sequences, taken from all of it, so a
machine's margin is the mean weight of the sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfkit.llm.word_arrays import Block, blocks

FEATURES = 1 << 12
# Labelled texts learned from, per language; 16 KB of features each.
TEXTS_PER_LANGUAGE = 300
UNDETERMINED = "und"
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "bg", "sr"),
}
# Relative frequencies are small; this brings them to a scale fit for learning.
SCALE = 100.0

# Letters in lower case, bytes of longer code points as they are, all else a space.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _sequences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature at each byte, and the range of features of each text."""
    letters = _LETTERS[block.data]
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) if len(letters) > 2 else letters[:0]
    slots = (codes * np.uint32(2654435769)) >> np.uint32(20)
    starts, ends = block.bounds[:-1], block.bounds[1:]
    ends = np.maximum(ends - 2, starts)
    return slots, np.minimum(starts, len(slots)), np.minimum(ends, len(slots))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            slots, starts, ends = _sequences(block)
            rows = [(np.bincount(slots[a:b], minlength=FEATURES) * (SCALE / max(b - a, 1))).astype(np.float32)
                    for a, b in zip(starts, ends, strict=True)]
            yield pa.record_batch({"lang": batch["lang"].slice(block.first, len(block)),
                                   "features": pa.array([r.tobytes() for r in rows], pa.binary())})


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 1.0, passes: int = 30) -> np.ndarray:
    """Weights, the bias last, of a linear support vector machine (dual
    coordinate descent on the squared hinge loss)."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, len(y) / (2 * max(positive.sum(), 1)), len(y) / (2 * max((~positive).sum(), 1)))
    slack, norms = 1 / (2 * cost * share), (x * x).sum(axis=1)
    alpha, weights, rng = np.zeros(len(y)), np.zeros(x.shape[1]), np.random.default_rng(1)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            slope = y[i] * (weights @ x[i]) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - slope / (norms[i] + slack[i]), 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


class LanguageModel:
    """Machines for families and for pairs of related languages."""

    def __init__(self, languages: np.ndarray, features: np.ndarray, families: dict[str, tuple[str, ...]]):
        family_of = {lang: name for name, members in families.items() for lang in members}
        self.languages = sorted(set(languages.tolist()))
        own = {lang: family_of.get(lang, f"only {lang}") for lang in self.languages}
        self.families = sorted(set(own.values()))
        self.members = [[k for k, lang in enumerate(self.languages) if own[lang] == f] for f in self.families]
        of_row = np.array([own[lang] for lang in languages])
        self.family_weights = [fit_svm(features, of_row == f) for f in self.families] if len(self.families) > 1 else []
        self.pair_weights = {}
        for members in self.members:
            for a, b in combinations(members, 2):
                rows = np.isin(languages, [self.languages[a], self.languages[b]])
                self.pair_weights[a, b] = fit_svm(features[rows], languages[rows] == self.languages[a])

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the number of its language and a score from 0 to 1."""
        slots, starts, ends = _sequences(block)
        n, count = len(block), np.maximum(ends - starts, 1)

        def margin(weights: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0.0], np.cumsum(weights[:-1][slots])])
            return (total[ends] - total[starts]) * SCALE / count + weights[-1]

        def certainty(m: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-np.clip(2 * m, -30, 30)))

        family, score = np.zeros(n, np.int64), np.ones(n)
        if self.family_weights:
            margins = np.stack([margin(w) for w in self.family_weights])
            family, score = margins.argmax(axis=0), certainty(margins.max(axis=0))
        votes = np.zeros((len(self.languages), n))
        for (a, b), weights in self.pair_weights.items():
            sure = certainty(margin(weights))
            votes[a] += (sure >= 0.5) + sure / len(self.languages)
            votes[b] += (sure < 0.5) + (1 - sure) / len(self.languages)
        choice = np.zeros(n, np.int64)
        for f, members in enumerate(self.members):
            here = np.flatnonzero(family == f)
            best = votes[members][:, here].argmax(axis=0)
            choice[here] = np.array(members)[best]
            rivals = len(members) - 1
            if rivals:
                # The share of pairwise certainty the winner holds.
                sure = votes[choice[here], here]
                whole = np.floor(sure + 1e-9)
                score[here] *= np.clip((sure - whole) * len(self.languages) / rivals, 0, 1)
        return choice, score


def learn(labelled: DataFrame, families: dict[str, tuple[str, ...]] = FAMILIES,
          per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit the machines on up to ``per_language`` texts of each language, those
    whose ids hash lowest.  ``labelled`` has ``doc_id``, ``text`` and ``lang``."""
    usable = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= per_language).select("doc_id").distinct()
    found = usable.join(F.broadcast(picked), "doc_id", "left_semi").select("text", "lang").mapInArrow(
        _feature_rows, "lang string, features binary").orderBy("lang", "features").toArrow()
    if not found.num_rows:
        return None
    features = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return LanguageModel(np.array(found["lang"].to_pylist()), features, families)


def identify(docs: DataFrame, model: LanguageModel | None, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``lang_pred`` and ``score``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    when nothing could be learned.  Columns of these two names are replaced.
    """
    kept = [c for c in (docs.columns if columns is None else columns) if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            read = batch.num_columns - 1
            for block in blocks(batch.column(read)):
                part = batch.slice(block.first, len(block))
                blank = part.column(read).is_null().to_numpy(zero_copy_only=False)
                choice, score = shared.value.predict(block)
                yield (part.remove_column(read)
                       .append_column("lang_pred", pa.array(names[np.where(blank, -1, choice)], pa.string()))
                       .append_column("score", pa.array(np.where(blank, 0.0, score), pa.float64())))

    read = docs.select(*kept, F.when(F.col("text").rlike("\\p{L}"), F.col("text")).alias("_letters"))
    kinds = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return read.mapInArrow(rows, kinds)
