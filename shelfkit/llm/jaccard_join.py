"""Near-duplicate texts: an exact join on the overlap of their word shingles.

Two texts are linked when their sets of shingles have a Jaccard similarity of
``percent`` / 100 or more.  The join never lists all pairs of a group:

1. Texts with equal sets are one node from the start.
2. A set that is similar to another has a number of shingles in common with it
   among its first ones, under any fixed order of all shingles, when "first" covers
   that number beyond the share in which similar sets may differ.  Texts whose
   first shingles are met too seldom elsewhere are out; most texts are, even if they
   quote passages that others quote.  The rest form candidate groups through the
   shingles at which they meet.
3. A candidate group is compared in tiles.  A group too large for one tile is
   cut into bands of set size, as sets of very different size cannot be similar,
   and blocks within a band.  In a tile, bitmaps of hashed shingles bound each
   overlap from above by counting bits; only pairs that pass are intersected
   exactly, as sorted arrays.  Pairs already connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.llm.word_arrays import HASH_BITS, blocks, mix, shingle_sets
from shelfkit.operators.graph import linked_components
from shelfkit.operators.keys import join_chosen
from shelfkit.session import Workspace

# A shingle is widespread when at least this many of some 4 million shingles
# read together by a task are equal.  Such shingles come last in the order, and the
# texts holding one are dealt out over several buckets.
REPEATS = 8
GATHERED = 4_000_000
# The most frequent widespread shingles kept to define the order: 8 bytes each.
WIDESPREAD = 500_000
# Shingle entries grouped by one call, and shingles compared in one tile.
BUCKET_ENTRIES = 500_000
TILE_SHINGLES = 2_000_000
SALTS = 64
# One in so many of a set's shingles must be met elsewhere among its first ones.
MEETING_SHARE = 10
# Bits of the largest bitmap, and what a small set counts for in a tile's size.
BITMAP_BITS = 4096
LEAST_WEIGHT = 256
# Size given to an index row that only carries a task's last widespread shingles.
NOT_A_TEXT = -1

_INDEX = pa.schema([("doc", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                    ("widespread", pa.list_(pa.int64()))])
_ENTRIES = pa.schema([("bucket", pa.int32()), ("shingles", pa.binary()), ("nodes", pa.binary())])


def _nodes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, the same for equal sets."""
    total = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _frequent(gathered: list[np.ndarray]) -> np.ndarray:
    if not gathered:
        return np.zeros(0, np.int64)
    found, counts = np.unique(np.concatenate(gathered), return_counts=True)
    return found[counts >= REPEATS].astype(np.int64)


def _index_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets, bounds = shingle_sets(block, words)
                nodes, sizes = _nodes(sets, bounds), np.diff(bounds)
                once = np.zeros(len(nodes), bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                gathered.append(sets[np.repeat(once, sizes)])
                frequent = [None] * len(block)
                if sum(map(len, gathered)) >= GATHERED:
                    frequent[0] = _frequent(gathered)
                    gathered = []
                yield pa.record_batch([batch.column(0).slice(block.first, len(block)), pa.array(sizes),
                                       pa.array(nodes), pa.array(frequent, pa.list_(pa.int64()))], schema=_INDEX)
        yield pa.record_batch([[None], [NOT_A_TEXT], [0], [_frequent(gathered)]], schema=_INDEX)
    return rows


def _places(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values an ascending table holds, and where."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def first_shingles(sets: np.ndarray, bounds: np.ndarray, percent: int, widespread: np.ndarray,
                   counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set, and the number of the set each belongs to.

    Of two similar sets, the smaller's ``1 + size // MEETING_SHARE`` shingles at least
    are among the first of both.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    known, at = _places(sets, widespread)
    if known.any():
        sets = sets[np.lexsort((sets, np.where(known, counts[at], 0), owner))]
    needed = -(-sizes * percent // 100)  # of a set, at least so many are in any similar one
    place = np.arange(len(sets)) - np.repeat(bounds[:-1], sizes)
    chosen = place < np.repeat(sizes - needed + 1 + sizes // MEETING_SHARE, sizes)
    return sets[chosen], owner[chosen]


def _entry_rows(words: int, percent: int, buckets: int, order):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widespread, counts = order.value
        for batch in batches:
            found, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for block in blocks(batch.column(0)):
                sets, bounds = shingle_sets(block, words)
                chosen, owner = first_shingles(sets, bounds, percent, widespread, counts)
                found.append(chosen)
                names.append(_nodes(sets, bounds)[owner])
            shingles, nodes = np.concatenate(found), np.concatenate(names)
            salt = np.where(_places(shingles, widespread)[0], nodes.view(np.uint64) % np.uint64(SALTS), np.uint64(0))
            bucket = (mix(shingles + (salt << np.uint64(HASH_BITS))) % np.uint64(buckets)).astype(np.int32)
            by = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[by], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(ends)):
                part = by[ends[k]:ends[k + 1]]
                yield pa.record_batch([[k], [shingles[part].tobytes()], [nodes[part].tobytes()]], schema=_ENTRIES)
    return rows


def _meetings(order):
    """The entries of a bucket whose shingle several nodes have."""
    def rows(table: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)
        nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64)
        by = np.lexsort((nodes, shingles))
        shingles, nodes = shingles[by], nodes[by]
        other = np.ones(len(by), bool)
        other[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
        shingles, nodes = shingles[other], nodes[other]
        same = shingles[1:] == shingles[:-1]
        met = np.concatenate([same, [False]]) | np.concatenate([[False], same]) | _places(shingles, order.value[0])[0]
        return pa.table({"shingle": shingles[met].view(np.int64), "node": nodes[met]})
    return rows


def _set_rows(words: int):
    """Put the set of each text beside what is known of its node.  A text with
    another set than the node's, under a repeated id, is left out."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.drop_columns(["text"])
            expected = batch["node"].to_numpy()
            for block in blocks(batch["text"]):
                sets, bounds = shingle_sets(block, words)
                own = np.flatnonzero(_nodes(sets, bounds) == expected[block.first:block.first + len(block)])
                packed = pa.array([sets[bounds[i]:bounds[i + 1]].tobytes() for i in own], pa.binary())
                yield known.take(pa.array(own + block.first)).append_column("shingles", packed)
    return rows


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set; sets differ by at least as many shingles as bits."""
    bits = 64
    while bits < min(2 * max(map(len, sets)), BITMAP_BITS):
        bits *= 2
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, members in zip(maps, sets, strict=True):
        flags = np.zeros(bits, np.uint8)
        flags[members % np.uint64(bits)] = 1
        row[:] = np.packbits(flags).view(np.uint64)
    return maps


def similar_groups(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For sets ordered by size, the number of the first set of each one's group.

    Sets are compared with those of another ``side``, or with all if every side
    is the same.
    """
    group, sizes, maps = np.arange(len(sets)), np.array([len(s) for s in sets]), _bitmaps(sets)
    two_sided = len(set(side.tolist())) > 1
    least = np.searchsorted(sizes, -(-sizes * percent // 100))
    for i in range(1, len(sets)):
        lo = least[i]
        differ = np.bitwise_count(maps[lo:i] ^ maps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[lo:i] + sizes[i]
        # With d shingles apart, (both - d) / 2 are shared of (both + d) / 2.
        may = (100 * (both - differ) >= percent * (both + differ)) & (group[lo:i] != group[i])
        if two_sided:
            may &= side[lo:i] != side[i]
        for j in lo + np.flatnonzero(may):
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group[group == old] = new
    return group


def _tile_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("candidate", "ascending"), ("size", "ascending"), ("node", "ascending")])
        candidate, nodes = table["candidate"].to_numpy(), table["node"].to_numpy()
        side, packed = table["side"].to_numpy(), table["shingles"]
        ends = [0, *np.flatnonzero(candidate[1:] != candidate[:-1]) + 1, len(candidate)]
        high, low = [], []
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            sets = [np.frombuffer(packed[i].as_py(), np.uint64) for i in range(start, end)]
            first = similar_groups(sets, side[start:end], percent)
            linked = np.flatnonzero(first != np.arange(end - start))
            high.append(nodes[start + linked])
            low.append(nodes[start + first[linked]])
        return pa.table({"high": np.concatenate(high), "low": np.concatenate(low)})
    return links


def _tiled(members: DataFrame, percent: int, least_tiles: int) -> DataFrame:
    """Give each node its tiles.  Small candidate groups share tiles; a large one
    is cut into size bands and blocks, and every pair of blocks that may hold
    similar sets is a tile."""
    weight = F.greatest("size", F.lit(LEAST_WEIGHT))
    banded = members.withColumn("band", F.floor(F.ln("size") / F.lit(float(np.log(100 / percent)))).cast("int"))
    per_band = banded.groupBy("candidate", "band").agg(F.sum(weight).alias("weight"))
    parts = per_band.groupBy("candidate").agg(
        F.sum("weight").alias("weight"),
        F.map_from_entries(F.collect_list(F.struct(
            "band", F.ceil(F.col("weight") * 2 / TILE_SHINGLES).cast("int")))).alias("parts"))
    total = parts.agg(F.sum("weight")).first()[0] or 0
    shared_tiles = max(least_tiles, 2 * total // TILE_SHINGLES)
    alone = F.col("weight") > TILE_SHINGLES
    own = F.struct("band", F.pmod(F.xxhash64("node"), F.col("parts")[F.col("band")]).cast("int").alias("part"))
    near = F.filter(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1),
                    lambda b: F.map_contains_key("parts", b))
    others = F.flatten(F.transform(near, lambda b: F.transform(
        F.sequence(F.lit(0), F.col("parts")[b] - 1), lambda k: F.struct(b.alias("band"), k.cast("int").alias("part")))))
    tiles = F.transform(others, lambda o: F.struct(
        F.xxhash64("candidate", F.least(F.col("own"), o), F.greatest(F.col("own"), o)).alias("tile"),
        (F.col("own") > o).cast("int").alias("side")))
    shared = F.array(F.struct(F.pmod(F.xxhash64("candidate"), F.lit(shared_tiles)).alias("tile"),
                              F.lit(0).alias("side")))
    return (banded.join(parts, "candidate").withColumn("own", own)
            .withColumn("tiles", F.when(alone, tiles).otherwise(shared))
            .select("node", "doc", "candidate", "size", "tiles"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.  Only the
    two named columns are read.  A NULL, empty or blank text has no shingles
    and links with nothing; a text of fewer than ``words`` words has one, its
    whole sequence.  Rows that repeat an id are compared like others.  Rows
    without an id are left out of the comparison, and their component is NULL.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Workspace(spark, "near-duplicates") as work:
        index = work.save(given.mapInArrow(
            _index_rows(words), "doc long, n_shingles long, node long, widespread array<long>"))
        widespread = (index.select(F.explode("widespread").alias("shingle")).groupBy("shingle").count()
                      .orderBy(F.desc("count"), "shingle").limit(WIDESPREAD).orderBy("shingle").toArrow())
        order = spark.sparkContext.broadcast((widespread["shingle"].to_numpy().astype(np.uint64),
                                              widespread["count"].to_numpy()))

        texts = index.where(F.col("n_shingles") != NOT_A_TEXT).drop("widespread")
        total = texts.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = int(max(partitions, total * (100 - percent + 100 // MEETING_SHARE) // 100 // BUCKET_ENTRIES))
        meetings = work.save(given.where("doc is not null").select("text").mapInArrow(
            _entry_rows(words, percent, buckets, order), "bucket int, shingles binary, nodes binary")
            .groupBy("bucket").applyInArrow(_meetings(order), "shingle long, node long"))
        sets = texts.where("n_shingles > 0 and doc is not null").groupBy("node").agg(
            F.min("doc").alias("doc"), F.first("n_shingles").alias("size"))
        smallest_partner = F.ceil(F.col("size") * percent / 100)
        # Spark takes some of these tables for far smaller than they are, and would broadcast
        # a row per text.  So joins that grow with the texts are merge joins.
        likely = work.save(sets.join(meetings.groupBy("node").count().hint("merge"), "node").where(
            F.col("count") > F.floor(smallest_partner / MEETING_SHARE)).drop("count"))
        near = join_chosen(meetings, likely.select("node"), "node")
        lowest = near.groupBy("shingle").agg(F.min("node").alias("low"))
        candidates = linked_components(near.join(lowest, "shingle"), "node", "low").withColumnRenamed(
            "label", "candidate")
        members = work.save(_tiled(work.save(likely.join(candidates, "node")), percent, partitions))
        known = members.select("node", "candidate", "size", "tiles")
        tiles = (join_chosen(given, members, "doc", F.size("tiles")).select("text", *known.columns)
                 .mapInArrow(_set_rows(words), known.withColumn("shingles", F.lit(b"")).schema)
                 .select("node", "candidate", "size", "shingles", F.inline("tiles")))
        links = tiles.groupBy("tile").applyInArrow(_tile_links(percent), "high long, low long")
        linked = linked_components(links, "high", "low")

        placed = sets.join(linked.hint("merge"), "node", "left").select(
            "node", "doc", F.coalesce("label", "node").alias("label"))
        smallest = placed.groupBy("label").agg(F.min("doc").alias("component_id"))
        found = placed.join(smallest.hint("merge"), "label").select("node", "component_id")
        return work.keep(texts.join(found.hint("merge"), "node", "left").select(
            F.col("doc").alias(id_col), "n_shingles",
            F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id")))
