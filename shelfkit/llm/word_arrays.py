"""Words, lines and shingles of whole batches of text as numpy arrays.

A batch of texts is one UTF-8 byte buffer, and a word is a run of bytes other
than ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return).  Words are named by 64-bit hashes computed for the whole
buffer at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled by itself.
BLOCK_BYTES = 1 << 17
# Texts in a block, so that a text's number fits in the high bits of a sort key.
BLOCK_TEXTS = 1 << 14
HASH_BITS = 48
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def grow(b: int) -> np.ndarray:
                factors = np.full(n, b, np.uint64)
                factors[0] = 1
                return np.multiply.accumulate(factors)
            self.up, self.down = grow(self.base), grow(self.inverse)
        return self.up[:n], self.down[:n]


_POWERS = Powers(0xD1342543DE82EF95)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range, equal for equal contents."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)


@dataclass
class Block:
    """Some consecutive texts of a batch: bytes, and where each text begins."""

    first: int  # number of the first text within the batch
    data: np.ndarray  # bytes
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of marked bytes; a run never crosses texts."""
        edge = np.empty(len(inside) + 1, bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[self.bounds] = True
        at = np.flatnonzero(edge)
        keep = inside[at[:-1]] if len(inside) else np.zeros(0, bool)
        return at[:-1][keep], at[1:][keep]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines that are not empty, without their line feeds."""
        return self.runs(self.data != 10)

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """Number, within the block, of the text holding each ascending position."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(starts, self.bounds)))

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of words, A-Z taken as a-z."""
        return range_hashes(_LOWER_VALUES[self.data], starts, ends)

    def exact_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.data], starts, ends)


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut a column of texts into blocks of bounded size; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(texts))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row within one text, and the number
    of each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k:k + n]
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[at]), at


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct ``size``-word shingles, A-Z taken as a-z.

    Returns 48-bit hashes, ascending within each text, and the bounds of each
    text's set.  A text of fewer words has one shingle, its whole sequence; a
    text without words has none.
    """
    starts, ends = block.words()
    text = block.text_of(starts)
    hashes = block.word_hashes(starts, ends)
    found, at = windows(hashes, text, size)
    owner = text[at]
    counts = np.bincount(text, minlength=len(block))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        upto = np.cumsum(counts)
        whole = range_hashes(hashes, upto[short] - counts[short], upto[short])
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    keys = np.sort((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (found & HASH_MASK))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & HASH_MASK, bounds
