"""Ranked search of whole texts for many queries at once.

Every term of a document has an impact, its share of a score.  A shard of documents
keeps, per term, a list of impacts and their maximum, and for pairs of terms that
queries often share, the largest joint impact in one document.  Two frequent terms
seldom both have their maximum in the same document, so the joint impacts bound what
a query's last terms can still add more tightly than the sum of their maxima.  Lists
are read in order of their maxima.  As soon as the rest can't lift a new document
among the best, only documents met so far are looked up in the lists that remain.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfkit.llm.word_arrays import Block, blocks
from shelfkit.session import Workspace

# A term is a run of letters and digits, where every character outside ASCII counts as a letter.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

# Bytes of query texts searched for in one pass over the documents; bounds what a task and the driver hold of them.
QUERY_BYTES = 16 << 20

# Pairs of terms whose joint impacts a shard computes: those that most queries share.
PAIRS = 500

# Term occurrences that a shard holds in memory, at least one batch of documents.
SHARD_POSTINGS = 2_000_000

POSTINGS = "id long, n_terms long, terms array<int>, counts array<int>"
HITS = "query int, id long, score long"

# Stands for a missing id; sorts last.
NO_ID = 2**63 - 1


@dataclass
class Queries:
    """Queries of one pass: the terms of each, by number, with how often it repeats them."""

    ids: list
    terms: list[str] = field(default_factory=list)
    asked: list[dict[int, int]] = field(default_factory=list)

    @classmethod
    def of(cls, rows: list) -> Queries:
        found, number = cls([r[0] for r in rows]), {}
        for _, text in rows:
            lowered = (text or "").encode().lower().decode()
            found.asked.append(Counter(number.setdefault(t, len(number)) for t in TERM.findall(lowered)))
        found.terms = list(number)
        return found

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the terms, ascending, and each one's number."""
        found = [b.word_hashes(*b.runs(TERM_BYTES[b.data])) for b in blocks(pa.array(self.terms, pa.string()))]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(hashes)
        return hashes[order], order.astype(np.int32)

    def shared_pairs(self) -> list[tuple[int, int]]:
        """The pairs of terms found in most queries, drawn from the terms found in most queries."""
        common = Counter(t for asked in self.asked for t in asked)
        often = {t for t, _ in common.most_common(int(2 * math.sqrt(PAIRS)))}
        pairs = Counter(p for asked in self.asked for p in combinations(sorted(often & asked.keys()), 2))
        return [p for p, _ in pairs.most_common(PAIRS)]


def term_counts(block: Block, hashes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms of each text of a block; then text, number and count of each query term in it."""
    starts, ends = block.runs(TERM_BYTES[block.data])
    text = block.text_of(starts)
    found = block.word_hashes(starts, ends)
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    known = hashes[at] == found
    keys, counts = np.unique((text[known] << 32) | numbers[at[known]], return_counts=True)
    return np.bincount(text, minlength=len(block)), keys >> 32, (keys & 0xFFFFFFFF).astype(np.int32), counts


def postings(docs: DataFrame, queries: Queries, id_col: str, text_col: str) -> DataFrame:
    """Each document with a term: its number of terms, and the query terms in it with their counts."""
    hashes, numbers = queries.hashes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sizes, text, terms, counts = term_counts(block, hashes, numbers)
                bounds = pa.array(np.searchsorted(text, np.arange(len(block) + 1)), pa.int32())
                out = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                    ["id", "n_terms", "terms", "counts"])
                yield out.filter(pc.greater(out.column(1), 0))

    named = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(rows, POSTINGS)


class Shard:
    """Impact lists of some documents."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int,
                 pairs: list[tuple[int, int]]):
        order = np.argsort(terms, kind="stable")
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.bounds))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.impacts, self.bounds[held])
        self.joint = self.joint_impacts(pairs)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[part], self.impacts[part]

    def joint_impacts(self, pairs: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The largest sum of two terms' impacts over the documents that hold both, 0 if none does."""
        found, own, last = {}, np.zeros(len(self.ids), np.int64), None
        for a, b in sorted(pairs):
            if a != last:
                own[:] = 0
                docs, impacts = self.postings(a)
                own[docs], last = impacts, a
            docs, impacts = self.postings(b)
            both = own[docs]
            found[a, b] = int(np.max((both + impacts)[both > 0], initial=0))
        return found

    def rests(self, order: list[int], asked: dict[int, int]) -> list[int]:
        """For each place in ``order``, the most that the terms from there on can add.

        Terms pair off where that lowers the bound most.  A document that holds both
        terms of a pair gets their joint impact at most, any other one term's maximum.
        """
        most = {t: asked[t] * int(self.most[t]) for t in order}
        savings = []
        for a, b in combinations(sorted(order), 2) if self.joint else ():
            if (a, b) in self.joint:
                times = min(asked[a], asked[b])
                together = times * self.joint[a, b] + sum((asked[t] - times) * int(self.most[t]) for t in (a, b))
                savings.append((most[a] + most[b] - max(together, most[a], most[b]), a, b))
        partner, saved = {}, {}
        for saving, a, b in sorted(savings, reverse=True):
            if saving > 0 and a not in partner and b not in partner:
                partner[a], partner[b], saved[a], saved[b] = b, a, saving, saving
        rests, rest, seen = [0], 0, set()
        for t in reversed(order):
            rest += most[t] - (saved[t] if partner.get(t) in seen else 0)
            seen.add(t)
            rests.append(rest)
        return rests[::-1]

    def best(self, asked: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, as far as they score ``least`` or more."""
        order = sorted((t for t in asked if self.most[t]), key=lambda t: -asked[t] * self.most[t])
        rests = self.rests(order, asked)
        scores, at = np.zeros(len(self.ids), np.int64), 0
        while at < len(order) and rests[at] >= least:
            docs, impacts = self.postings(order[at])
            scores[docs] += asked[order[at]] * impacts
            at += 1
            if at % 4 == 0 and rests[at] < 2 * max(least, int(scores.max())):
                least = max(least, kth_largest(scores, k))
        found = np.flatnonzero(scores >= max(least - rests[at], 1))
        left = scores[found]
        for place in range(at, len(order)):
            docs, impacts = self.postings(order[place])
            held = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            left = left + np.where(docs[held] == found, asked[order[place]] * impacts[held], 0)
            least = max(least, kth_largest(left, k))
            keep = left >= least - rests[place + 1]
            found, left = found[keep], left[keep]
        return first_hits(self.ids[found], left, k)


def kth_largest(values: np.ndarray, k: int) -> int:
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0


def first_hits(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    near = np.flatnonzero(scores >= max(kth_largest(scores, k), 1))
    order = near[np.lexsort((ids[near], -scores[near]))][:k]
    return ids[order], scores[order]


def shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_words: int,
           pairs: list[tuple[int, int]]) -> Iterator[Shard]:
    def built(held: list[pa.RecordBatch]) -> Shard:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, sizes = (table.column(c).to_numpy() for c in ("id", "n_terms"))
        lists = table.column("terms").combine_chunks()
        docs = np.repeat(np.arange(len(ids)), pc.list_value_length(lists).to_numpy())
        terms = lists.flatten().to_numpy()
        counts = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 75 + 25 * sizes.astype(np.int64) * n_docs // n_words
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))
        return Shard(ids, terms, docs, impacts, len(weights), pairs)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= SHARD_POSTINGS:
            yield built(held)
            held, size = [], 0
    if held:
        yield built(held)


def _search(docs: DataFrame, queries: Queries, k: int, id_col: str, text_col: str, work: Workspace) -> DataFrame:
    index = work.save(postings(docs, queries, id_col, text_col))
    n_docs, n_words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(queries.terms))], np.int64)
    asked, pairs = queries.asked, queries.shared_pairs()

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for shard in shards(batches, weights, n_docs, n_words, pairs):
            for q, terms in enumerate(asked):
                ids, scores = best[q]
                more = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
                best[q] = first_hits(np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]]), k)
        numbers = np.repeat(np.arange(len(asked), dtype=np.int32), [len(ids) for ids, _ in best])
        if len(numbers):
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate(c)) for c in
                                                                   zip(*best, strict=True))], ["query", "id", "score"])

    found = index.where(F.size("terms") > 0).mapInArrow(hits, HITS)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: the query's id, ``rank`` from 1, the
    document's id and ``score``, equal scores in order of the ids, which are integers.

    A term weighs more the fewer documents hold it, counts more the more often a
    document repeats it and the shorter that document is.  Terms are compared by 64-bit
    hashes, A-Z as a-z.  Documents are scored whole and all of them are searched; other
    columns are ignored.  A NULL or empty text has no terms: as a document it is never
    found, as a query it finds nothing.  Repeated rows are searched, or answered, each
    by itself.  A document without an id sorts last.

    Queries are taken in passes of a bounded number of bytes; a pass reads all documents once.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("_id"), F.col(query_text_col).alias("_text"))
    size = asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    schema = f"number int, {query_id_col} {dict(queries.dtypes)[query_id_col]}"
    with Workspace(spark, "search") as work:
        found = []
        for part in range(passes):
            rows = asked.where(F.pmod(F.xxhash64("_id", "_text"), F.lit(passes)) == part).collect()
            taken = Queries.of(rows)
            if taken.terms:
                names = spark.createDataFrame(list(enumerate(taken.ids)), schema)
                hits = _search(docs, taken, k, id_col, text_col, work).join(F.broadcast(names), F.col("query") == F.col("number"))
                found.append(work.save(hits.select(
                    query_id_col, "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "score")))
        if not found:
            return spark.createDataFrame([], f"{schema.split(', ')[1]}, rank int, {id_col} long, score long")
        result = found[0]
        for more in found[1:]:
            result = result.unionByName(more)
        return work.keep(result)
