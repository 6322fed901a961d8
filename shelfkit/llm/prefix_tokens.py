"""SentencePiece encoding and decoding with a model file of merge type.

Every prefix of a text has one token that its encoding ends with, so a table of
last tokens holds the encodings of all prefixes.  An automaton finds the pieces
that end at each character.  A piece is the last token there if merging leaves it
and the last token before it apart.  The ids are then read off backwards.

That pairs suffice follows from how merging works: the first merge across a border
between two tokens would also happen if these two stood alone.
"""

from __future__ import annotations

import codecs
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.llm.byte_pair import Remembered

# The character that stands for a space in a model file.
SPACE_MARK = "▁"

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

MERGE_MODEL = 2

# Words whose ids a Python worker remembers, and the characters they may have.
WORDS = 700_000
LONG_WORD = 40

# Texts converted at once.
ROWS = 500

# Spaces with the word behind them.  No piece has a space behind another character.
SPACED_WORD = re.compile(" +[^ ]*")

# In the table of last tokens: the text begins here, or the character before has no piece.
NONE = -1

# Every byte that belongs to no character becomes a replacement character of its own.
codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a Protocol Buffers message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            at += size
            yield number, data[at - size:at]


class PieceTokens:
    """Encoder and decoder of one model file.

    Only what the file needs is supported: pieces merged by score, bytes for
    characters without a piece, and texts that are taken as they are behind one
    added space.
    """

    def __init__(self, model: bytes):
        parts = list(message_fields(model))
        trainer, normalizer = ({k: v for n, part in parts if n == number for k, v in message_fields(part)}
                               for number in (2, 3))
        taken_as_is = (not normalizer.get(2) and normalizer.get(3, 1) and not normalizer.get(4, 1)
                       and normalizer.get(5, 1) and not trainer.get(24))
        if trainer.get(3) != MERGE_MODEL or not trainer.get(35) or not taken_as_is:
            raise ValueError("only merge models with byte fallback that take texts as they are are supported")
        self.ids: dict[str, int] = {}
        self.pieces, self.scores, self.strings, self.byte_ids = [], [], [], [0] * 256
        for i, fields in enumerate(dict(message_fields(part)) for n, part in parts if n == 1):
            text, kind = fields[1].decode().replace(SPACE_MARK, " "), fields.get(3, NORMAL)
            self.pieces.append(text)
            self.scores.append(struct.unpack("<f", fields.get(2, bytes(4)))[0])
            if kind == NORMAL:
                self.ids[text] = i
                self.strings.append(text.encode())
            elif kind == BYTE:
                value = int(text[1:-1], 16)
                self.byte_ids[value] = i
                self.strings.append(bytes([value]))
            elif kind in (UNKNOWN, CONTROL):
                self.strings.append(trainer.get(44, " ⁇ ".encode()) if kind == UNKNOWN else b"")
            else:
                raise ValueError("pieces that are defined by the user or unused are not supported")
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("pieces with a space behind another character are not supported")
        self.lengths = [*map(len, self.pieces)]
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.score_of = {text: self.scores[i] for text, i in self.ids.items()}
        self.history = Remembered(self.merging)
        self.fitting = Remembered(self.fits)
        self.word_ids = RememberedWords(lambda word: array("i", self.tokens(" " + word)).tobytes())

    def merging(self, token: int) -> tuple[list[float], list[str], list[str]] | None:
        """How a piece comes about: before each merge, the merge's score and the first
        and last symbol; then the piece itself.  None if its characters merge otherwise.

        The highest score merges first, the leftmost of equals.
        """
        symbols = list(self.pieces[token])
        scores, first, last = [], [symbols[0]], [symbols[-1]]
        while len(symbols) > 1:
            found = [(-self.score_of[pair], at) for at in range(len(symbols) - 1)
                     if (pair := symbols[at] + symbols[at + 1]) in self.score_of]
            if not found:
                return None
            score, at = min(found)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            scores.append(-score)
            first.append(symbols[0])
            last.append(symbols[-1])
        return [*scores, -inf], first, last

    def fits(self, pair: int) -> bool:
        """Whether merging leaves two tokens, given as one number, apart.

        Both come about side by side, the merge with the higher score first, unless
        the symbols at their border merge before.
        """
        before, token = divmod(pair, len(self.pieces))
        right = self.history[token]
        if before == NONE or right is None:
            return right is not None
        left_scores, _, ends = self.history[before]
        right_scores, starts, _ = right
        i = j = 0
        while True:
            left_score, right_score = left_scores[i], right_scores[j]
            across = self.score_of.get(ends[i] + starts[j], -inf)
            if across > left_score and across >= right_score:
                return False
            if left_score >= right_score:
                if left_score == -inf:
                    return True
                i += 1
            else:
                j += 1

    def tokens(self, text: str) -> list[int]:
        """Ids of a text in which spaces are as the model sees them."""
        # The last token of the text up to each character, times the number of pieces.
        # The place behind the text, which is also place -1, stands for its beginning.
        n = len(self.pieces)
        none, last = NONE * n, [NONE * n] * (len(text) + 1)
        lengths, fitting = self.lengths, self.fitting
        for end, token in self.automaton.iter(text):
            if last[end] == none and fitting[last[end - lengths[token]] + token]:
                last[end] = token * n
        ids, at = [], len(text) - 1
        while at >= 0:
            token = last[at] // n
            if token == NONE:
                ids += [self.byte_ids[b] for b in reversed(text[at].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= lengths[token]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        text = text.replace(SPACE_MARK, " ")
        if "  " in text or text[0] == " ":
            words = [w[1:] for w in SPACED_WORD.findall(" " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.word_ids.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace_each_byte")
        first = next((i for i in ids if self.strings[i]), 0)
        return text[1:] if self.pieces[first].startswith(" ") else text


class RememberedWords(Remembered):
    """More words and their ids, without very long words."""

    def __missing__(self, word: str) -> bytes:
        self.missed += 1
        if self.missed > 20 * WORDS:
            self.clear()
            self.missed = 0
        found = self.find(word)
        if len(self) < WORDS and len(word) <= LONG_WORD:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> PieceTokens:
    """One encoder for all tasks that a Python worker runs."""
    return PieceTokens(model)


def _lists(packed: list[bytes]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _converted(rows: DataFrame, model_path: str, source: str, target: str, kind: str, convert) -> DataFrame:
    """Put ``convert(model, values)`` in the column ``target`` in place of ``source``."""
    with open(model_path, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    named = (rows.drop(target) if target != source else rows).withColumnRenamed(source, target)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model.value)
        for batch in found:
            at = batch.schema.get_field_index(target)
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield part.set_column(at, target, convert(tokens, part.column(at).to_pylist()))

    return named.mapInArrow(batches, named.withColumn(target, F.lit(None).cast(kind)).schema)


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the token ids of its texts, an array, in place of the texts.

    A NULL text counts as empty and has no tokens.  Strings such as ``<s>`` inside a
    text are ordinary text.  Rows are converted one by one, so repeated rows stay
    and an empty table gives one; a column already named ``ids_col`` is replaced.
    """
    return _converted(docs, model_path, text_col, ids_col, "array<int>",
                      lambda tokens, texts: _lists([tokens.encode(t or "") for t in texts]))


def decode(tokens: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with texts in place of token ids; bytes that are no UTF-8 become
    replacement characters, NULL becomes the empty text."""
    return _converted(tokens, model_path, ids_col, text_col, "string",
                      lambda pieces, rows: pa.array([pieces.decode(ids or []) for ids in rows], pa.string()))
