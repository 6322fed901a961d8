"""Byte-pair encoding and decoding with a tokenizer file.

A text is cut at the file's special strings, then into words by the byte-level
pattern.  Within a word the pairs of neighbouring symbols wait in a priority
queue by merge rank; a merge relinks the neighbours in a doubly linked list and
queues the two new pairs.  Entries whose symbols have changed since are skipped.
Decoding joins the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words, and runs between spaces, whose ids a task remembers.
REMEMBERED_WORDS = 250_000

WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


# A space that white space or the end follows; elsewhere a space begins a word.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Remembered(dict):
    """Results of ``find``, kept for the words met first, which include the
    frequent ones.  After many words it did not know, it starts anew."""

    def __init__(self, find):
        super().__init__()
        self.find, self.missed = find, 0

    def __missing__(self, word: str) -> bytes:
        self.missed += 1
        if self.missed > 20 * REMEMBERED_WORDS:
            self.clear()
            self.missed = 0
        found = self.find(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


class BytePairs:
    """Encoder and decoder of one tokenizer file; ids are packed as little-endian
    unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.word_ids = Remembered(lambda word: self.packed(self.merge(word.encode())))
        self.run_ids = Remembered(lambda run: self.words(" " + run))
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec.get("added_tokens") or []
        kind = (spec.get("pre_tokenizer") or {}).get("type")
        if model["type"] != "BPE" or kind != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("special strings that take in their surroundings are not supported")
        vocab = model["vocab"]
        characters = byte_characters()
        value = {c: b for b, c in enumerate(characters)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [vocab[a + b] for a, b in pairs]
        self.single = [vocab[c] for c in characters]
        self.strings = [b""] * (max([*vocab.values(), *(t["id"] for t in added)]) + 1)
        for token, i in vocab.items():
            self.strings[i] = bytes(value[c] for c in token)
        for t in added:
            self.strings[t["id"]] = t["content"].encode()
        self.special = {t["content"]: self.packed([t["id"]]) for t in added}
        by_length = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        found = array("I", ids)
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the lowest rank merges first, the leftmost of equals.

        An entry of the queue is ``rank * n + place``; it is stale when the pair
        now at that place has another rank.
        """
        rank_of, n = self.ranks.get, len(word)
        symbols = [self.single[b] for b in word]
        ranks = [*map(rank_of, zip(symbols, symbols[1:], strict=False)), None]
        queue = [r * n + i for i, r in enumerate(ranks) if r is not None]
        heapq.heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            if ranks[i] != rank:
                continue
            j = after[i]
            symbols[i] = joined = self.joined[rank]
            symbols[j], ranks[i], ranks[j] = -1, None, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                r = ranks[i] = rank_of((joined, symbols[k]))
                if r is not None:
                    heapq.heappush(queue, r * n + i)
            h = before[i]
            if h >= 0:
                r = ranks[h] = rank_of((symbols[h], joined))
                if r is not None:
                    heapq.heappush(queue, r * n + h)
        return [s for s in symbols if s >= 0]

    def words(self, text: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, WORD_PATTERN.findall(text)))

    def plain(self, text: str) -> bytes:
        """Ids of a text without special strings.  A space that no white space
        follows always begins a word, so the runs between such spaces are encoded
        apart and remembered whole."""
        if LOOSE_SPACE.search(text):
            return self.words(text)
        first, *runs = text.split(" ")
        return self.words(first) + b"".join(map(self.run_ids.__getitem__, runs))

    def encode(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            return self.plain(text)
        return b"".join(self.special[p] if p in self.special else self.plain(p) for p in self.cut.split(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _converted(docs: DataFrame, tokenizer_path: str, column: str, kind: str, convert) -> DataFrame:
    """Replace ``column`` through ``convert(pairs, value)``, row by row within Arrow batches."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(spec.value)
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = [convert(pairs, v.as_py()) for v in part.column(at)]
                yield part.set_column(at, column, pa.array(values, pa.binary() if kind == "binary" else pa.string()))

    return docs.mapInArrow(rows, docs.withColumn(column, F.lit(None).cast(kind)).schema)


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of its texts in place of the texts.

    Ids are packed as little-endian unsigned 32-bit integers, the form in which
    token shards are stored.  A NULL text counts as empty.  Special strings of
    the tokenizer inside a text become their own ids.
    """
    named = docs.drop(ids_col) if ids_col != text_col else docs
    return _converted(named.withColumnRenamed(text_col, ids_col), tokenizer_path, ids_col, "binary",
                      lambda pairs, text: pairs.encode(text or ""))


def decode(tokens: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with texts in place of packed token ids; bytes that are no UTF-8
    become replacement characters."""
    named = tokens.drop(text_col) if ids_col != text_col else tokens
    return _converted(named.withColumnRenamed(ids_col, text_col), tokenizer_path, text_col, "string",
                      lambda pairs, ids: pairs.decode(ids or b""))
