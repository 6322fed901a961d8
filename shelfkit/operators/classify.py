"""Multinomial naive Bayes text classification with DataFrame aggregates.

Training counts the tokens of each class in one combining aggregate, which moves a
row per token and class; scoring joins each document's tokens with one row of class
weights per token, so the work is spread and no model matrix is built in one place.
Only the per-class summary (one row per class) is brought to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.session import materialize

# Tokens are runs of letters and digits, lower-cased.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(df: DataFrame, keep: str, text_cols: list[str]) -> DataFrame:
    """``(keep, token)``: a row for each token in each document's whole text."""
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols]))
    return df.select(keep, F.explode(F.split(text, TOKEN_SPLIT)).alias("token")).where(F.col("token") != "")


@dataclass
class NaiveBayes:
    classes: list[tuple[str, float, float]]   # (label, log prior, log denominator)
    token_class: DataFrame                    # (token, label, log_count) for seen pairs


def train(docs: DataFrame, id_col: str, label_col: str, text_cols: list[str]) -> NaiveBayes:
    """Fit class priors and Laplace-smoothed token likelihoods."""
    known = tokens(docs.where(F.col(id_col).isNotNull()), label_col, text_cols)
    per_pair = materialize(known.groupBy("token", label_col).agg(F.count(F.lit(1)).alias("n")))
    v = per_pair.select("token").distinct().count()
    per_class = per_pair.groupBy(label_col).agg(F.sum("n").alias("tokens"))
    class_docs = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("docs"))
    summary = class_docs.join(per_class, label_col, "left").collect()
    total = sum(r["docs"] for r in summary)
    classes = [(r[label_col], math.log(r["docs"] / total), math.log((r["tokens"] or 0) + v))
               for r in summary]
    token_class = per_pair.select("token", F.col(label_col).alias("label"),
                                  F.log(F.col("n") + F.lit(1.0)).alias("log_count"))
    return NaiveBayes(classes, token_class)


def predict(model: NaiveBayes, docs: DataFrame, id_col: str, text_cols: list[str]) -> DataFrame:
    """``(id, label, log_score)``: the most probable class of each document.

    score(d, c) = log prior(c) - K_d * log(N_c + V) + sum over tokens t of d
    seen with c of k_dt * log(n_ct + 1), where K_d counts d's known tokens.
    """
    by_label = model.token_class.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "log_count"))).alias("_by_label"))
    weights = by_label.select("token", F.array(*[
        F.coalesce(F.col("_by_label")[F.lit(label)], F.lit(0.0)) for label, _, _ in model.classes]).alias("_weights"))
    matched = tokens(docs, id_col, text_cols).join(weights, "token").groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_kd"), *[F.sum(F.col("_weights")[i]).alias(f"_m{i}") for i in range(len(model.classes))])
    scored = docs.select(id_col).distinct().join(matched, id_col, "left")
    options = []
    for i, (label, prior, denom) in enumerate(model.classes):
        s = F.lit(prior) - F.coalesce("_kd", F.lit(0)) * F.lit(denom) + F.coalesce(f"_m{i}", F.lit(0.0))
        options.append(F.struct(s.alias("log_score"), F.lit(label).alias("label")))
    best = F.greatest(*options) if len(options) > 1 else options[0]
    return scored.select(id_col, best["label"].alias("label"), best["log_score"].alias("log_score"))
