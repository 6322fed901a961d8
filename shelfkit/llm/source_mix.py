"""Mixing sources to target token counts by entropy balancing.

Every source gets a share of the words to take, by weight and within what its
documents can give.  Its documents' rates, how often each is expected in the mix,
are as near to once each as the target allows (least relative entropy), and at
most ``MOST_COPIES``.  Such rates grow or fall exponentially with a document's
size.  As a document belongs to one source, the dual problem splits into one
number per source.  Newton's method finds them all at once: each step is an
aggregate over the counts of documents by source and size.

Rates are then rounded down to whole copies.  What that leaves over is dealt out
along its running sum from the largest size down, and a few documents make up for
the words still missing.  Sums are kept in decimals, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkit.operators.keys import number_rows
from shelfkit.session import Workspace, broadcast_if_small

MOST_COPIES = 2
WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
# Newton's method stops when all sources are this near to their target, or after so many steps.
TOLERANCE = 1e-9
NEWTON_STEPS = 40
SIZE_BLOCK = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE_OF_ALL) -> DataFrame:
    """``(source, source_size, target)`` with one row per source.

    Weights go to the sources in code-point order, NULL last, again and again.
    Targets share ``share`` times all words by weight; what exceeds
    ``MOST_COPIES`` times a source's size is shared anew among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sources.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    most = (F.col("source_size") * MOST_COPIES).cast("double")
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.asc_nulls_last("source"))
    full_before = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full_before) / open_weight
    return (weighed.withColumn("_most", most).withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_most") / F.col("_weight"), F.col("_level")))
                        .over(everything))
            .select("source", "source_size", F.least(
                "_most", F.coalesce(F.col("_level") * F.col("_weight"), "_most")).alias("target")))


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.exp(tilt * size), F.lit(float(MOST_COPIES)))


def _of_source(counts: DataFrame, by_source: DataFrame) -> DataFrame:
    """``counts`` with the columns that ``by_source`` has of each source."""
    named = by_source.withColumnRenamed("source", "_source")
    return counts.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_tilts(counts: DataFrame, targets: DataFrame, work: Workspace) -> DataFrame:
    """``(source, target, tilt)``: the exponent per word at which a source's rates
    give its target.

    ``counts`` has the number of documents, ``docs``, by ``source`` and ``size``.  Newton
    steps are taken on the logarithm of the words taken; where one would leave the
    interval known to hold the solution, the interval is halved.
    """
    ratio, most = F.log(F.col("target") / F.col("source_size")), F.log(F.lit(float(MOST_COPIES)))
    smallest = counts.groupBy("source").agg(F.min("size").alias("_smallest"))
    state = work.save(_of_source(smallest, targets).select(
        "source", "target", (F.least(ratio, F.lit(0.0)) / F.col("_smallest")).alias("low"),
        (F.when(ratio > 0, most).otherwise(0.0) / F.col("_smallest")).alias("high"),
        F.when(ratio >= most - TOLERANCE, most / F.col("_smallest")).otherwise(0.0).alias("tilt")))
    rate, words = _rate(F.col("tilt"), F.col("size")), F.col("size") * F.col("docs")
    growing = F.when(rate < MOST_COPIES, rate * words * F.col("size")).otherwise(0.0)

    def total(value: Column) -> Column:
        return F.sum(value.cast("decimal(28,6)")).cast("double")

    tilt, taken, target = F.col("tilt"), F.col("_taken"), F.col("target")
    newton = tilt - F.log(taken / target) * F.try_divide(taken, F.col("_slope"))
    for _ in range(NEWTON_STEPS):
        reached = _of_source(counts, state.select("source", "target", "low", "high", "tilt")).groupBy(
            "source", "target", "low", "high", "tilt").agg(total(rate * words).alias("_taken"), total(growing).alias("_slope"))
        bounded = reached.withColumns({"low": F.when(taken <= target, tilt).otherwise(F.col("low")),
                                       "high": F.when(taken >= target, tilt).otherwise(F.col("high")),
                                       "_newton": newton, "settled": F.abs(taken - target) <= TOLERANCE * target + 0.001})
        state = work.save(bounded.select(
            "source", "target", "low", "high", F.when(F.col("settled"), tilt).when(
                F.col("_newton").between(F.col("low"), F.col("high")), F.col("_newton")).otherwise(
                (F.col("low") + F.col("high")) / 2).alias("tilt"), "settled"))
        if state.where("not settled").isEmpty():
            break
    return state.select("source", "target", "tilt")


def _dealt_copies(counts: DataFrame, tilts: DataFrame) -> DataFrame:
    """``(source, size, docs, copies, target)``: copies of all documents of each size
    together, within about one document of the target.

    A source's running sum is taken in blocks of ``SIZE_BLOCK`` sizes.
    """
    expected = _rate(F.col("tilt"), F.col("size")) * F.col("docs")
    whole = F.floor(expected + TOLERANCE)
    parts = _of_source(counts, tilts).select(
        "source", "size", "docs", "target", whole.alias("_whole"),
        F.greatest(expected - whole, F.lit(0.0)).cast("decimal(18,12)").alias("_rest"),
        F.floor(F.col("size") / SIZE_BLOCK).alias("_block"))
    blocks = parts.groupBy("source", "_block").agg(F.sum("_rest").alias("_total"))
    larger = Window.partitionBy("source").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(F.col("source").alias("_source"), F.col("_block").alias("_of"),
                           F.coalesce(F.sum("_total").over(larger), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source", "_block").orderBy(F.desc("size")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = F.col("_before") + F.col("_within") + F.lit(0.5)
    return parts.withColumn("_within", F.sum("_rest").over(inside)).join(
        before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of"))).select(
        "source", "size", "docs", "target",
        F.least(F.col("_whole") + F.floor(upto) - F.floor(upto - F.col("_rest")), F.col("docs") * MOST_COPIES)
        .cast("long").alias("copies"))


def _made_up(dealt: DataFrame) -> DataFrame:
    """``dealt`` with the words that a source still lacks, or has too many, made up for.

    Of the sizes between two powers of two, the one with most room for further
    copies and the one with most copies take part: at most 126 a source, from the
    largest down.
    """
    missing = dealt.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_missing"))
    entry = F.struct("size", "docs", "copies")
    helpers = dealt.groupBy("source", F.floor(F.log2("size")).alias("_class")).agg(
        F.array(F.max(F.struct((F.col("docs") * MOST_COPIES - F.col("copies")).alias("most"), entry.alias("entry"))),
                F.max(F.struct(F.col("copies").alias("most"), entry.alias("entry")))).alias("_two")).groupBy("source").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_two.entry"))), asc=False).alias("_helpers"))

    def change(state: Column, helper: Column) -> Column:
        more = F.greatest(-helper["copies"], F.least(
            F.round(state["missing"] / helper["size"]).cast("long"), helper["docs"] * MOST_COPIES - helper["copies"]))
        return F.struct((state["missing"] - more * helper["size"]).alias("missing"), F.array_append(
            state["changes"], F.struct(helper["size"].alias("size"), more.alias("more"))).alias("changes"))

    start = F.struct(F.col("_missing").alias("missing"),
                     F.array().cast("array<struct<size:bigint,more:bigint>>").alias("changes"))
    changes = _of_source(helpers, missing).select(
        F.col("source").alias("_source"), F.inline(F.aggregate("_helpers", start, change, lambda state: state["changes"]))
    ).withColumnRenamed("size", "_size")
    return dealt.join(changes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left").select(
        "source", "size", "docs", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                share: float = SHARE_OF_ALL) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` is the number of words, 0 for a NULL text; an empty document is taken
    0 times.  Which of several documents of one size get a further copy depends on
    their ids alone.
    """
    with Workspace(docs.sparkSession, "source-mix") as work:
        words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
        sizes = work.save(docs.select("doc_id", "source", words.alias("size")))
        targets = work.save(source_targets(sizes, weights, share))
        counts = work.save(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
        plan = work.save(_made_up(work.save(_dealt_copies(counts, source_tilts(counts, targets, work)))))

        placed = number_rows(sizes.where("size > 0").withColumn("_order", F.xxhash64("doc_id")),
                             ["source", "size", "_order", "doc_id"], "_place")
        first = placed.groupBy("source", "size").agg(F.min("_place").alias("_first"))

        def same(left: DataFrame, right: DataFrame) -> Column:
            return left["source"].eqNullSafe(right["source"]) & (left["size"] == right["size"])

        shares = work.save(plan.join(first, same(plan, first)).select(
            plan["source"], plan["size"], "docs", "copies", "_first"))
        by_size = broadcast_if_small(shares)
        further = F.col("_place") - F.col("_first") < F.col("copies") % F.col("docs")
        taken = placed.join(by_size, same(placed, by_size)).select(
            "doc_id", placed["source"], placed["size"],
            (F.floor(F.col("copies") / F.col("docs")) + further.cast("long")).alias("copies"))
        empty = sizes.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("copies"))
        every, goal = taken.unionByName(empty), targets.withColumnRenamed("source", "_source")
        return work.keep(every.join(broadcast_if_small(goal), F.col("source").eqNullSafe(F.col("_source"))).select(
            "doc_id", "source", "size", "source_size", "target", "copies"))
