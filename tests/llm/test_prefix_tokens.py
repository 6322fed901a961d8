"""Piece encoding against the tokenizer's own library.  All texts are made up."""

import os
import random

import pytest
import sentencepiece

from shelfkit.llm import prefix_tokens
from shelfkit.llm.queries import PIECE_FILE, tokenizer_path

PARTS = ["the", "ing", " ", "    ", "\n", "\t", "▁", "é", "中", "🎉", "<s>", "<0x0A>", "q", "zz", "10", "́", "aaa", "\0"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name=PIECE_FILE))


def made_up_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 50))) for _ in range(n)]


def test_ids_and_texts_match_the_library(spark, library):
    texts = made_up_texts(3, 300) + [" " * 67, "a" * 99, "", "x y" * 50_000, "unbroken" * 20_000]
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in enumerate(texts)] + [(0, None, 5, "kept")] * 2,
                                 "doc_id long, text string, piece_ids long, token string")
    encoded = prefix_tokens.encode(docs, tokenizer_path(name=PIECE_FILE))
    rows = encoded.collect()
    assert len(rows) == len(texts) + 2 and {r.token for r in rows} == {"kept"}
    by_text = [r for r in rows if r.doc_id > 0]
    assert all(r.piece_ids == library.encode(texts[r.doc_id]) for r in by_text)
    back = prefix_tokens.decode(encoded, tokenizer_path(name=PIECE_FILE)).collect()
    assert all(r.text == library.decode(library.encode(texts[r.doc_id])) for r in back if r.doc_id > 0)
    assert [r.text for r in back[-2:]] == ["", ""]


def test_encoding_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert prefix_tokens.encode(docs, tokenizer_path(name=PIECE_FILE)).collect() == []


def test_ids_that_no_text_has(library):
    with open(tokenizer_path(name=PIECE_FILE), "rb") as file:
        tokens = prefix_tokens.PieceTokens(file.read())
    for ids in ([0, 300], [200, 150], [226, 400], [35, 35], [1, 300, 2], [259, 300]):
        assert tokens.decode(ids) == library.decode(ids)


def test_other_model_files_are_refused():
    with open(os.path.join(os.path.dirname(tokenizer_path()), PIECE_FILE), "rb") as file:
        parts = list(prefix_tokens.message_fields(file.read()))
    trainer = next(value for number, value in parts if number == 2)
    with pytest.raises(ValueError, match="merge models"):
        prefix_tokens.PieceTokens(bytes([18, 2, 24, 1]))
    assert dict(prefix_tokens.message_fields(trainer))[3] == prefix_tokens.MERGE_MODEL
