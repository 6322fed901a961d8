"""Operators on words and lines, against plain Python versions.  All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfkit.llm import byte_pair, jaccard_join, language, line_quality
from shelfkit.llm.jaccard_join import near_duplicate_groups, similar_groups
from shelfkit.llm.licences import SENTENCES, find_licences
from shelfkit.operators import keys
from shelfkit.session import materialize

DOCS = "doc_id long, text string, lang string, source string, node long, label string"


def words(text):
    return (text or "").encode().split()


def frame(spark, texts, **columns):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i, "a"), 7, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def shingles(text, size=5):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())


def components(sets, percent=80):
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one two", "One TWO", "one two three", "a b c d e", "A b c d E"]
    shared = prose(rng, 60)
    for _ in range(12):
        base = prose(rng, rng.choice([8, 30, 200, 900])).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(f"{shared} {prose(rng, 100)}")
    found = {r.doc_id: r for r in near_duplicate_groups(frame(spark, texts)).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    expected = components(sets)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(sets[i]), expected[i]) for i in sets}


def test_near_duplicates_never_broadcast_a_row_per_text(spark, monkeypatch):
    """Joins hold when every table that grows with the texts is too large to broadcast."""
    rng = random.Random(8)
    texts = [text for _ in range(30) for text in [prose(rng, 100)] for _ in range(2)]
    texts = [f"{text} end" if i % 4 == 1 else text for i, text in enumerate(texts)]
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 0)
    joins = []
    monkeypatch.setattr(jaccard_join.Workspace, "keep", lambda self, df: joins.append(
        df._jdf.queryExecution().sparkPlan().toString()) or materialize(df))
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}
    assert "SortMergeJoin" in joins[-1] and "BroadcastHashJoin" not in joins[-1]


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_groups(frame(spark, []).limit(0)).count() == 0


def test_tile_of_two_sides_compares_across_only():
    sets = [np.arange(10, dtype=np.uint64)] * 3
    assert similar_groups(sets, np.array([0, 0, 0]), 80).tolist() == [0, 0, 0]
    assert similar_groups(sets[:2], np.array([0, 1]), 80).tolist() == [0, 0]


def test_measures_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "\n\n", "a # b\n\na # b\n c", "é ü\x0b\x0c\r\n日本", "x " * 50, prose(rng, 300, 40),
             f"{prose(rng, 30)}\n{prose(rng, 12)} " * 3]
    found = {r.doc_id: r for r in line_quality.judge_documents(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w, lines = words(text), [line for line in (text or "").encode().split(b"\n") if line.split()]
        eights = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if eights[tuple(w[k:k + 8])] > 1 for j in range(8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_shared_lines_go_and_depleted_documents_with_them(spark):
    rng = random.Random(9)
    notice = "All offers on these pages end soon so do not wait and order now before the others do it"
    texts = [f"{notice}\n{prose(rng, 40)}" for _ in range(8)] + [f"{notice} \nshort  end" for _ in range(2)]
    copies = [prose(rng, 50)] * 9
    docs = frame(spark, texts + copies)
    judged = {r.doc_id: r for r in line_quality.judge_documents(docs, max_texts=5).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {8, 9}
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(docs, max_texts=5).collect()}
    assert set(kept) == set(range(19)) - {8, 9}
    assert kept[0] == texts[0] and kept[3] == texts[3].split("\n")[1]
    assert all(kept[i] == copies[0] for i in range(10, 19))


def test_shared_lines_are_judged_alike_at_every_size(spark):
    rng = random.Random(10)
    lines = {"notice": prose(rng, 30), "saying": prose(rng, 30)}
    for size in (200, 1000):
        kinds = ["notice" if i % 10 == 0 else "saying" if i % 40 == 1 else "plain" for i in range(size)]
        texts = [f"{lines.get(kind, prose(rng, 30))}\n{prose(rng, 10)}" for kind in kinds]
        verdicts = {(kinds[r.doc_id], r.kept) for r in line_quality.judge_documents(frame(spark, texts)).collect()
                    if r.doc_id > 1}
        assert verdicts == {("notice", False), ("saying", True), ("plain", True)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"en": ["th", "ing", "er", "wh", "ed"], "de": ["sch", "ung", "ei", "ch", "pf"],
                 "fr": ["eau", "oi", "é", "que", "ai"], "es": ["ción", "ll", "ado", "ñ", "os"]}
    texts, langs = [], {}
    for i in range(240):
        lang = list(syllables)[i % 4]
        texts.append(" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)))
        langs[i] = lang
    texts += [None, "", "12 34 !?"]
    docs = frame(spark, texts, lang=langs)
    model = language.learn(docs.where("doc_id < 160"))
    told = {r.doc_id: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert sum(told[i].lang_pred == langs[i] for i in range(160, 240)) >= 78
    assert [(told[i].lang_pred, told[i].score) for i in (240, 241, 242)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in told.values())
    assert language.learn(docs.where("lang is null")) is None


def test_licences_in_their_usual_wordings(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer.\n2. Redistributions in binary form must "
           "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.\n3. Neither the name of Example Inc. "
           "nor\n   the names of its contributors may be used to endorse or promote products derived from this software "
           "without specific prior written permission.")
    gnu = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as "
           "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any "
           "later version.")
    expected = {
        bsd: ["BSD-3-Clause"],
        gnu.format(";", "General Public License", ";", "2"): ["GPL-2.0-or-later"],
        gnu.format(":", "General Public License", ",", "3"): ["GPL-3.0-or-later"],
        gnu.format(";", "Lesser General Public License", ";", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format(":", "Affero General Public License", ",", "3"): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "Published under the moon licence.": [],
    }
    found = {r.doc_id: r for r in find_licences(frame(spark, list(expected))).collect()}
    assert [found[i].licences for i in range(len(expected))] == list(expected.values())
    assert found[len(expected) - 1].unknown_sentences == ["Published under the moon licence."]


def test_licences_need_their_clauses_in_a_row(spark):
    grant, source, binary, endorse = (next(t for n, t in SENTENCES if n == f"bsd-{part}")
                                      for part in ("grant", "source", "binary", "endorse"))
    mit = "\n\n".join(t for n, t in SENTENCES if n in ("mit-grant", "mit-notice"))
    advertising = ("All advertising materials mentioning features or use of this software\nmust display the following "
                   "acknowledgement: This product includes software developed by Example Inc. and others.")
    modify = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
    expected = {
        f"{grant}\n(1) {source}\n(2) {binary}": ["BSD-2-Clause"],
        f"{grant}\na) {source}\nb) {binary}\nc) {endorse}": ["BSD-3-Clause"],
        f"{grant}\n1. {source}\n2. {binary}\n3. {advertising}\n4. {endorse}": ["BSD-4-Clause"],
        f"{grant}\n{source}\n" + "Something else is told here.\n" * 50 + binary: [],
        f"{modify} version 2 as\npublished by the Free Software Foundation.": ["GPL-2.0-only"],
        f"{modify} as published by the Free Software Foundation; version 2 of the License.": ["GPL-2.0-only"],
        "    GNU GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Preamble": ["GPL-3.0-only"],
        "// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
        "// SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\nOR not": ["Apache-2.0", "MIT", "ISC"],
        f"MIT License\n\nCopyright (c) Example\n\n{mit}".replace(", ", ",\n"): ["MIT"],
        "Words.\nCC0 1.0 Universal\nMore words.": ["CC0-1.0"],
        "To the extent possible under law, the author has waived all copyright and\nrelated or neighboring rights to this "
        "work.": ["CC0-1.0"],
    }
    found = {r.doc_id: r.licences for r in find_licences(frame(spark, list(expected))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_licences_by_sentence_sequences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted\n"
           "provided that the following conditions are met: Redistributions of source code must retain the above "
           "copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form "
           "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.")
    endorse = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
               "promote products derived from this software without specific prior written permission.")
    texts = [None, "", "No terms here.", "Intro\nreleased under the  MIT license\nmore", bsd, bsd + endorse,
             "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", "See the moon licence."]
    found = {r.doc_id: r for r in find_licences(frame(spark, texts)).collect()}
    assert [found[i].licences for i in range(8)] == [
        [], [], [], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["Apache-2.0", "CC-BY-NC-4.0"], []]
    assert found[1].unknown_sentences == [] and found[2].sentence_names == []


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library_and_decode_back(spark, tokenizer_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    pieces = [" ", "  ", "\n", "\t", "\x1c", "\x85", "the", "é", "1", "²", "!", "'s", "<|endoftext|>", "日本", "😀",
              "a" * 300, "\r\n", "Ⅷ"]
    texts = [None, ""] + ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(400)]
    tokens = byte_pair.encode(frame(spark, texts), tokenizer_path)
    for r in tokens.collect():
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == expected
    back = byte_pair.decode(tokens, tokenizer_path)
    assert back.where(F.col("text").isNull()).count() == 0
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
