"""Near-duplicate vectors: an exact range join on the angle between them.

Pivots cut the vectors into cells, each vector being at home with its nearest
pivot.  By the triangle inequality a partner lies no farther across the border
between two cells than the largest linked angle, so a vector also visits every
cell whose border is that near, and no other.  Each cell then compares its home
vectors with its visitors alone.  Equal vectors are one node with a count.

The sharper the data cluster, the fewer cells a vector visits.  Vectors without
any structure visit most cells, and the join is then a comparison in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkit.operators.graph import linked_components
from shelfkit.session import Workspace

# Home vectors a cell should have, and the most pivots (sent to every task).
CELL_VECTORS = 4096
MOST_PIVOTS = 1024
# Most home vectors and visitors compared in one tile; larger cells are cut.
TILE_HOME = 8192
TILE_VISITORS = 32768
# Home vectors multiplied with a tile's visitors at once.
STRIP = 128
# Single-precision products this near the limit are computed again in double.
DOUBTFUL = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or infinite parts, and not zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Packed double vectors of one length as rows of length 1."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def visited_cells(vectors: np.ndarray, pivots: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, and a table of the cells it visits."""
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    # The sine of the angle to the border of each cell, against that of the largest linked angle.
    over = near[np.arange(len(home)), home][:, None] - near
    visits = over <= (math.sqrt(1 - min_cosine**2) + 1e-9) * apart
    visits[np.arange(len(home)), home] = True
    return home, visits


def _placed(pivots: dict[int, np.ndarray], min_cosine: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                for start in range(0, len(own), 2000):
                    part = batch.take(pa.array(own[start:start + 2000]))
                    packed = pa.array([np.array(v.as_py(), np.float64).tobytes() for v in part["vector"]], pa.binary())
                    home, visits = visited_cells(_matrix(packed), pivots[int(length)], min_cosine)
                    cells = [np.flatnonzero(v).astype(np.int32) for v in visits]
                    yield pa.record_batch({
                        "node": part["node"], "length": part["length"], "copies": part["copies"], "packed": packed,
                        "home": pa.array(home, pa.int32()), "cells": pa.array(cells, pa.list_(pa.int32()))})
    return rows


def compare_tile(home: np.ndarray, visitors: np.ndarray, copies: np.ndarray,
                 min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each home vector, how many rows among the visitors it is linked with; for
    each visitor, the first visitor it is connected with inside the tile; and the
    same for each home vector, or -1 if it is linked with none."""
    counts = np.zeros(len(home), np.int64)
    label, met_first = np.arange(len(visitors)), np.full(len(home), -1)
    rough_home, rough_visitors = home.astype(np.float32), visitors.astype(np.float32).T
    for start in range(0, len(home), STRIP):
        near = rough_home[start:start + STRIP] @ rough_visitors
        rows, columns = np.nonzero(near >= min_cosine - DOUBTFUL)
        doubt = np.flatnonzero(near[rows, columns] < min_cosine + DOUBTFUL)
        keep = np.ones(len(rows), bool)
        for at in range(0, len(doubt), 65536):
            part = doubt[at:at + 65536]
            exact = np.einsum("ij,ij->i", home[start + rows[part]], visitors[columns[part]])
            keep[part] = exact >= min_cosine
        rows, columns = rows[keep], columns[keep]
        counts[start:start + STRIP] += np.bincount(
            rows, copies[columns], minlength=min(STRIP, len(home) - start)).astype(np.int64)
        begins, ends = np.flatnonzero(np.diff(rows, prepend=-1)), np.flatnonzero(np.diff(rows, append=-1)) + 1
        met_first[start + rows[begins]] = columns[begins]
        for a, b in zip(begins, ends, strict=True):
            met = np.unique(label[columns[a:b]])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    return counts, label, np.where(met_first < 0, -1, label[met_first])


def _tile_rows(min_cosine: float):
    def rows(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        at_home = table["at_home"].to_numpy()
        home, guests = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        if not len(home) or not len(guests):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                             "low": pa.array([], pa.int64())})
        vectors = _matrix(table["packed"].combine_chunks())
        nodes = table["node"].to_numpy()
        counts, label, first = compare_tile(vectors[home], vectors[guests], table["copies"].to_numpy()[guests],
                                            min_cosine)
        joined = np.flatnonzero(label != np.arange(len(label)))
        # A cell's visitors may be cut into several tiles; the home vectors, which meet them all, connect these.
        low = pa.array(nodes[guests][first], mask=(first < 0) | (nodes[guests][first] == nodes[home]))
        return pa.table({
            "node": np.concatenate([nodes[home], nodes[guests][joined]]),
            "links": np.concatenate([counts, np.zeros(len(joined), np.int64)]),
            "low": pa.concat_arrays([low, pa.array(nodes[guests][label[joined]])])})
    return rows


def _pivots(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Pivots for each vector length: the vectors whose hashes are lowest."""
    found = {}
    for length, count in nodes.groupBy("length").count().collect():
        wanted = min(math.ceil(count / CELL_VECTORS), MOST_PIVOTS)
        chosen = nodes.where(F.col("length") == length).orderBy(F.xxhash64("vector"), "node").limit(wanted)
        packed = [np.array(r.vector, np.float64).tobytes() for r in chosen.select("vector").collect()]
        found[length] = _matrix(pa.array(packed, pa.binary()))
    return found


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows are linked at a cosine of ``min_cosine`` or more, in double precision.
    ``n_links`` counts the other rows, copies included; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row that has it.  A
    vector that is NULL, empty, zero or not finite links with nothing, and so do
    vectors of different lengths.  A row without an id links like others but
    lends no id.
    """
    with Workspace(vectors.sparkSession, "vector-links") as work:
        given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        sound = given.where(usable(F.col("vector")))
        nodes = work.save(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                          .select("*", F.size("vector").alias("length"), F.monotonically_increasing_id().alias("node")))
        placed = work.save(nodes.select("node", "length", "copies", "vector").mapInArrow(
            _placed(_pivots(nodes), min_cosine),
            "node long, length int, copies long, packed binary, home int, cells array<int>"))

        # One row per cell: its numbers of home and visitor parts.
        at_home = placed.groupBy("length", F.col("home").alias("cell")).agg(F.count(F.lit(1)).alias("homes"))
        visits = placed.select("length", F.explode("cells").alias("cell")).groupBy("length", "cell").agg(
            F.count(F.lit(1)).alias("visitors"))
        parts = F.broadcast(at_home.join(visits, ["length", "cell"]).select(
            "length", "cell", F.ceil(F.col("homes") / TILE_HOME).alias("home_parts"),
            F.ceil(F.col("visitors") / TILE_VISITORS).alias("visitor_parts")))

        def spread(rows: DataFrame, own: str, other: str, home: bool) -> DataFrame:
            """Send a row's part of its cell to every part of the other side."""
            mine = F.pmod(F.xxhash64("node"), F.col(own))
            return rows.join(parts, ["length", "cell"]).select(
                "node", "copies", "packed", F.lit(home).alias("at_home"), "length", "cell", mine.alias("mine"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("theirs"))

        key = ["node", "copies", "packed", "at_home", "length", "cell"]
        homes = spread(placed.withColumn("cell", F.col("home")), "home_parts", "visitor_parts", True).select(
            *key, F.col("mine").alias("home_part"), F.col("theirs").alias("visitor_part"))
        guests = spread(placed.withColumn("cell", F.explode("cells")), "visitor_parts", "home_parts", False).select(
            *key, F.col("theirs").alias("home_part"), F.col("mine").alias("visitor_part"))
        found = work.save(homes.unionByName(guests).groupBy("length", "cell", "home_part", "visitor_part").applyInArrow(
            _tile_rows(min_cosine), "node long, links long, low long"))

        labels = linked_components(found.where("low is not null"), "node", "low")
        counted = found.groupBy("node").agg(F.sum("links").alias("links"))
        grouped = nodes.select("node", "id", "vector").join(counted, "node").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        smallest = grouped.groupBy("label").agg(F.min("id").alias("component_id"))
        known = grouped.join(smallest, "label").select(F.col("vector").alias("_vector"), "links", "component_id")
        component = F.coalesce("component_id", "id")
        return work.keep(given.withColumn("_usable", F.when(usable(F.col("vector")), F.col("vector")))
                         .join(known, F.col("_usable") == F.col("_vector"), "left").select(
            F.col("id").alias(id_col), F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
            component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))
