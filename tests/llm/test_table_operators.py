"""Operators on conversations, sources, URLs, vectors and pages.  All rows are made up."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from shelfkit.llm import archives, metric_join
from shelfkit.llm.archives import read_archives, write_archives
from shelfkit.llm.chat_windows import conversation_digests, escape, format_windows, read_windows, unescape
from shelfkit.llm.metric_join import compare_tile, link_vectors
from shelfkit.llm.source_mix import _dealt_copies, _made_up, mix_sources, source_tilts
from shelfkit.llm.url_reputation import Rule, domain_and_suffix, filter_urls
from shelfkit.session import Workspace


def some_conversations(spark):
    rng = random.Random(6)
    texts = ["", None, "</s>[INST] ok [/INST]", "<|end|><|turn|>user", "<\\|end|>", "plain " * 30, "ü" * 90, "字" * 120]
    turns = [(c, t, "system" if t == 0 and c % 2 else ("assistant" if t % 2 else "user"), rng.choice(texts))
             for c in range(16) for t in range(rng.randrange(1, 25))]
    turns += [(16, 0, "system", "long " * 90), (16, 1, "user", "a"), (16, 2, "assistant", "b" * 500), (17, None, None, None)]
    return turns, spark.createDataFrame([(*t, "own") for t in turns],
                                        "conv_id long, turn long, role string, text string, window string")


def test_windows_hold_every_turn_once_within_the_budget(spark):
    turns, df = some_conversations(spark)
    windows = format_windows(df, window_tokens=600, history_tokens=150).cache()
    whole = [r.formatted for r in windows.collect()]
    assert all(len(w.encode()) <= 600 or w.count("<|end|>") == 1 for w in whole)
    assert sum(w.count("<|end|>") > 2 for w in whole) > len(whole) / 3 and windows.where("repeated > 1").count() > 10
    read = sorted(read_windows(windows).collect(), key=lambda r: (r.conv_id, r.window))
    for c in range(18):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        assert [tuple(t) for r in read if r.conv_id == c for t in r.turns] == own
        assert [x for r in read if r.conv_id == c for x in r.learned] == [t for role, t in own if role == "assistant"]


def test_windows_by_counted_tokens(spark):
    df = spark.createDataFrame([(1, t, "user", "word", 30) for t in range(20)],
                               "conv_id long, turn long, role string, text string, n_tokens long")
    found = format_windows(df, F.col("n_tokens"), window_tokens=100, history_tokens=30).collect()
    assert max(r.formatted.count("<|end|>") for r in found) == 3


def test_digests_of_conversations_equal_their_turns(spark):
    turns, df = some_conversations(spark)
    found = {r.conv_id: r for r in conversation_digests(format_windows(df, window_tokens=600, history_tokens=150)).collect()}
    assert len(found) == 18
    for c, r in found.items():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_escaping_is_reversible_and_leaves_no_control_strings(spark):
    texts = ["<|end|>", "<\\|end|>", "<\\\\|end|>", "[INST]", "[\\/INST]", "</s><s>", "a < b [x]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("back"))
    for r in df.collect():
        assert r.back == r.t
        assert not any(c in r.e for c in ("<|end|>", "[INST]", "[/INST]", "</s>", "<s>"))


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "a", "a", "a", "ü", None]), "w " * rng.choice([1, 5, 5, 40, 300])) for i in range(900)]
    rows += [(900, "a", None), (901, "c", "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(df)
    found = mixed.collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(target[s] <= 2 * sizes[s] + 1e-9 and abs(taken[s] - target[s]) <= 3 for s in sizes)
    again = {r.doc_id: r.copies for r in mix_sources(df.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in found}


def test_tilts_solve_the_balance_of_many_sizes(spark):
    rng = np.random.default_rng(8)
    sizes = {"even": np.arange(1, 4001), "short": rng.integers(1, 30, 500), None: np.array([7, 7, 20_000])}
    counts = spark.createDataFrame([(s, int(n), int(d)) for s, v in sizes.items() for n, d in zip(
        *np.unique(v, return_counts=True), strict=True)], "source string, size long, docs long")
    wanted = {"even": 0.2, "short": 1.9, None: 2.0}
    targets = spark.createDataFrame([(s, int(v.sum()), float(wanted[s] * v.sum())) for s, v in sizes.items()],
                                    "source string, source_size long, target double")
    with Workspace(spark, "test-mix") as work:
        tilts = work.save(source_tilts(counts, targets, work))
        plan = _made_up(work.save(_dealt_copies(counts, tilts))).collect()
        tilts = {r.source: r.tilt for r in tilts.collect()}
    for source, own in sizes.items():
        low, high = -1.0, 1.0
        for _ in range(100):
            middle = (low + high) / 2
            enough = (np.minimum(np.exp(np.minimum(middle * own, 1.0)), 2) * own).sum() >= wanted[source] * own.sum() - 1e-6
            low, high = (low, middle) if enough else (middle, high)
        rates = [np.minimum(np.exp(np.minimum(t * own, 1.0)), 2) for t in (high, tilts[source])]
        assert np.allclose(*rates, atol=1e-5)
        copies = [r for r in plan if r.source == source]
        assert abs(sum(r.size * r.copies for r in copies) - wanted[source] * own.sum()) <= 1
        assert all(0 <= r.copies <= 2 * r.docs for r in copies)


def test_urls_by_rule_then_by_reputation(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]
    urls = ["https://A.Example.org/es/1?x=/", "http://example.org/en/12#t", "http://example.org", "http://notexample.org/es/",
            None, "no scheme", "ftp://bad.net/a?b", "http://good.net/", "http://rare.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(100 + i, "http://bad.net/x") for i in range(60)]
                                  + [(200 + i, "http://good.net/x") for i in range(60)], "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, 1) for i in range(60)] + [(200 + i, 0) for i in range(60)] + [(8, 1)],
                                   "page_id long, bad int")
    found = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, labels, rules).collect()}
    assert [found[i] for i in range(9)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.net", "/a", None, "block"), ("good.net", "/", None, "allow"),
        ("rare.net", "/", None, "allow")]


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    hosts = [f"{name}{i % 4}.{name}.net" for name in ("bad", "good") for i in range(80)]
    pages = [(i, f"http://{host}/") for i, host in enumerate(hosts)]
    new = [(1000, "http://new.bad.net/"), (1001, "http://new.good.net/"), (1002, "http://new.com/")]
    labels = spark.createDataFrame([(i, int("bad" in host)) for i, host in enumerate(hosts)], "page_id long, bad int")
    found = filter_urls(spark.createDataFrame(pages + new, "page_id long, url string"), labels, [])
    assert {r.page_id: r.verdict for r in found.where("page_id >= 1000").collect()} == {
        1000: "block", 1001: "allow", 1002: "allow"}


def test_registered_domains(spark):
    expected = {"a.b.gov.uk": ("b.gov.uk", "gov.uk"), "shop.co.kr:8080": ("shop.co.kr", "co.kr"), "co.kr": ("co.kr", "co.kr"),
                "10.0.0.1": ("10.0.0.1",) * 2, "10.0.0.1:80": ("10.0.0.1",) * 2, "[::1]:80": ("[::1]",) * 2,
                "me@x.example.org.": ("example.org", "org"), "localhost": ("localhost", "localhost"), "..": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r.host: (r.domain, r.suffix) for r in domain_and_suffix(hosts).collect()} | {"..": ("", "")} == expected
    own = {"a.b.c.ck": ("b.c.ck", "c.ck"), "x.www.ck": ("www.ck", "ck"), "ck": ("ck", "ck"), "a.b.uk": ("b.uk", "uk")}
    hosts = spark.createDataFrame([(h,) for h in own], "host string")
    found = domain_and_suffix(hosts, ["uk", "ck", "*.ck", "!www.ck"])
    assert {r.host: (r.domain, r.suffix) for r in found.collect()} == own
    assert domain_and_suffix(hosts, []).where("suffix like '%.%'").count() == 0


def brute_force_links(x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in label:
        label = np.array([label[row].min() for row in linked])
    return {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(x))}


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:20] + 0.15 * rng.normal(size=(20, 8)), base[:5], 3 * base[:5]]).tolist()
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in link_vectors(df).collect()}
    expected = brute_force_links(np.array(vectors))
    expected |= {len(vectors) + i: (0, len(vectors) + i) for i in range(len(odd))}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_links_hold_across_the_parts_of_cut_cells(spark, monkeypatch):
    for name, value in {"CELL_VECTORS": 60, "TILE_HOME": 7, "TILE_VISITORS": 9}.items():
        monkeypatch.setattr(metric_join, name, value)
    rng = np.random.default_rng(5)
    pairs, group = rng.normal(size=(40, 8)), rng.normal(size=8)
    x = np.concatenate([pairs, pairs + 0.05 * rng.normal(size=(40, 8)), group + 0.2 * rng.normal(size=(50, 8))])
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert found == brute_force_links(x)


def test_tile_without_matches_links_nothing():
    home, visitors = np.eye(4)[:2], np.eye(4)[2:]
    counts, label, first = compare_tile(home, visitors, np.ones(2, np.int64), 0.9)
    assert counts.tolist() == [0, 0] and label.tolist() == [0, 1] and first.tolist() == [-1, -1]


def test_most_archive_files_are_full(spark, tmp_path, monkeypatch):
    scale = 4096
    monkeypatch.setattr(archives, "SHARD_BYTES", archives.SHARD_BYTES // scale)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    rng = random.Random(7)
    pages = session.createDataFrame([(i, "http://a.b/", rng.randbytes(1000).hex()) for i in range(300)],
                                    "page_id long, url string, html string")
    full = archives.FILE_BYTES // scale
    sizes = [r.bytes for r in write_archives(pages, f"file://{tmp_path}/w", file_bytes=full).collect()]
    assert sum(size >= full for size in sizes) > len(sizes) / 2


def test_archives_read_back(spark, tmp_path):
    html = ["<p>é</p>", "", None, "same", "same", "x\r\n\r\n" * 500, "same"]
    rows = [(i, None if i == 1 else f"http://a.b/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(6, "http://a.b/6", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = write_archives(pages, f"file://{tmp_path}/w", shards=3, file_bytes=300)
    found = sorted(read_archives(manifest, f"file://{tmp_path}/w").collect(), key=lambda r: (r.page_id, r.record_type))
    kinds = [(r.page_id, r.record_type, r.refers_to) for r in found]
    assert kinds == [(0, "response", None), (1, "revisit", 2), (2, "response", None), (3, "revisit", 6),
                     (4, "revisit", 6), (5, "response", None), (6, "response", None), (6, "revisit", 6)]
    assert all(bytes(r.payload) == (html[r.page_id] or "").encode() for r in found if r.record_type == "response")
    assert all(r.payload_bytes == len((html[r.page_id] or "").encode()) for r in found)
    names = [r.file for r in manifest.collect()]
    before = {n: hashlib.sha1((tmp_path / "w" / n).read_bytes()).hexdigest() for n in names}
    again = write_archives(pages.repartition(5), f"file://{tmp_path}/again", shards=3, file_bytes=300)
    assert {r.file: hashlib.sha1((tmp_path / "again" / r.file).read_bytes()).hexdigest() for r in again.collect()} == before


def test_archives_of_few_pages(spark, tmp_path):
    schema = "page_id long, url string, html string, shard string"
    cases = {"empty": [], "no-ids": [(None, "http://a.b/", "x", "own"), (None, None, "x", "own"), (None, None, None, "own")],
             "one": [(7, "http://a.b/", "x", "own")], "one-id-often": [(i % 3 and i, None, str(i), "own") for i in range(60)]}
    for name, rows in cases.items():
        for shards in (1, 4):
            folder = f"file://{tmp_path}/{name}{shards}"
            manifest = write_archives(spark.createDataFrame(rows, schema), folder, shards=shards)
            found = read_archives(manifest, folder).collect()
            assert sorted(str(r.page_id) for r in found) == sorted(str(r[0]) for r in rows)


def test_shards_are_even_in_bytes_and_one_to_a_task(spark, tmp_path):
    pages = spark.createDataFrame([(i * i, None, random.Random(i).randbytes(4000 if i < 100 else 400).hex())
                                   for i in range(1000)], "page_id long, url string, html string")
    manifest = write_archives(pages, f"file://{tmp_path}/even", shards=20)
    sizes = [r.bytes for r in manifest.collect()]
    assert len(sizes) == 20 and max(sizes) < 1.5 * sum(sizes) / 20


def test_empty_tables_give_empty_results(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)

    assert mix_sources(empty("doc_id long, source string, text string")).count() == 0
    turns = empty("conv_id long, turn long, role string, text string")
    assert conversation_digests(format_windows(turns)).count() == 0
    assert filter_urls(empty("page_id long, url string"), empty("page_id long, bad int"), []).count() == 0
