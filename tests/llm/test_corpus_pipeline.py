"""Stages of the corpus pipeline.  All texts are made up."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_documents_stay_when_no_language_is_told(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)], DOCS)
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_duplicates_are_told_apart_by_id_and_text(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (2, c), (3, d), (None, d), (4, a)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, b), (1, a), (2, c), (3, d)]


CLASHING = DOCS + ", source string, n_chars long, host string, text_id string, lines string, score double, _copy int"


def clashing(spark, rows):
    """Documents with columns named like those that the stages use inside."""
    return spark.createDataFrame([(i, text, lang, source, len(text or ""), "own", "own", "own", 0.5, 7)
                                  for i, text, lang, source in rows], CLASHING)


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_own_columns_come_through_every_stage(spark):
    notice = words("notice", 25)
    docs = clashing(spark, [(i, f"{words(f'x{i}y', 40)}\n{notice}", "en" if i % 2 else None, "a") for i in range(30)]
                    + [(99, None, None, None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [c.split()[0] for c in CLASHING.split(", ")]
        rows = docs.collect()
        assert rows and {(r.host, r.text_id, r.lines, r.score, r._copy) for r in rows} == {("own", "own", "own", 0.5, 7)}
        assert all(r.n_chars == len(r.text) for r in rows)
    assert sum(notice in r.text for r in rows) <= 2


def test_mix_meets_its_target_without_ids(spark):
    rows = [(None, words(f"w{i % 150}v", 20), "en", "a") for i in range(200)]
    rows += [(5, words(f"z{i}v", 20), "en", "b") for i in range(200)]
    mixed = corpus_pipeline.mix_documents(spark, clashing(spark, rows), "")
    # Half as many words again as there are, and no source may have more than twice its own.
    assert mixed.count() == 600
    assert mixed.where("source = 'a'").count() in range(395, 402)


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    rows = [(i, words(f"x{i}y", 40), "en", "ab"[i % 2]) for i in range(40)]
    copy = words("x3y", 39) + " changed"
    rows += [(50, copy, "en", "a"), (51, "too short", "en", "a"), (52, None, "en", "a"), (53, words("x3y", 40), None, None)]
    clashing(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= set(range(40)) and len(tokens) >= 50
    assert all(r.token_ids for r in tokens)
