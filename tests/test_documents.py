"""Decoding messages and conforming schemaless documents."""

import json

from shelfkit.operators import changes as CH
from shelfkit.sources.tables import FEED_SCHEMA


def envelope(event: dict) -> str:
    return json.dumps({"schema": {"type": "string"}, "payload": json.dumps(event)})


def event(op, oid, doc=None):
    e = {"operationType": op, "documentKey": {"_id": {"$oid": oid}}}
    if doc is not None:
        e["fullDocument"] = doc
    return e


def feed(spark, values):
    rows = [(i + 1, "t", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


# Made-up product documents and messages for the test, including broken ones.
DOC = {"SKU": "893", "gia_moi": {"$numberDouble": "96000.0"}, "Gia_Moi": "120000.0",
       "GIA_CU": "96.000đ", "Rating": 4, "Review_Count": "12", "So_Trang": 12.5,
       "Ten_NCC": 7, "Ten_NXB": None, "ten_tac_gia": "Lan", "Giam_Gia": {"$numberInt": "10"}}


def test_decode_envelope_bare_and_malformed(spark):
    values = [envelope(event("insert", "a1", DOC)), json.dumps(event("update", "a2")),
              envelope(event("insert", "a3"))[:40], None, json.dumps({"operationType": 5}),
              json.dumps(event("Insert", "a4", DOC))]
    out = {r["src_seq"]: r for r in CH.decode(feed(spark, values)).collect()}
    assert (out[1]["well_formed"], out[1]["op"], out[1]["doc_id"], out[1]["has_document"]) == (
        True, "insert", "a1", True)
    assert (out[2]["well_formed"], out[2]["has_document"]) == (True, False)
    assert not out[3]["well_formed"] and not out[4]["well_formed"] and not out[5]["well_formed"]
    assert out[6]["op"] == "Insert"
    inserts = CH.filter_operations(CH.decode(feed(spark, values))).collect()
    assert [r["src_seq"] for r in inserts] == [1]


def test_only_whole_json_texts_with_string_payloads_are_well_formed(spark):
    # Made-up broken messages: text behind the event, also such that closes an array.
    good = json.dumps(event("insert", "a1"))
    values = [good, f" {good}\n", f"{good} trailing", f"{good}]x", f"{good}, 5", f"{good}{good}",
              json.dumps({"payload": event("insert", "a2")}), json.dumps({"payload": f"{good} x"})]
    out = {r["src_seq"]: r["well_formed"] for r in CH.decode(feed(spark, values)).collect()}
    assert [out[i + 1] for i in range(len(values))] == [True, True] + [False] * 6


def test_number_before_a_line_break_is_not_plain(spark):
    doc = {"SKU": "1", "Gia_Moi": "12\n", "Gia_Cu": "12"}
    row = CH.staged_rows(CH.decode(feed(spark, [envelope(event("insert", "d", doc))]))).first()
    assert (row["sale_price"], row["list_price"]) == (None, 12.0)


def test_conform_rules(spark):
    row = CH.staged_rows(CH.decode(feed(spark, [envelope(event("insert", "d", DOC))]))).first()
    assert row["sku"] == "893"
    assert row["sale_price"] == 120000.0        # exact spelling wins over "gia_moi"
    assert row["list_price"] is None            # "96.000đ" is not a plain number
    assert row["rating"] == 4.0
    assert row["review_count"] == 12            # quoted integral number
    assert row["page_count"] is None            # 12.5 is not integral
    assert row["supplier"] is None              # a number in a string column
    assert row["publisher"] is None             # JSON null
    assert row["author"] == "Lan"               # matched ignoring case
    assert row["discount"] == 10.0              # wrapped number unwrapped
    assert row["title"] is None                 # missing field


def test_redelivered_and_repeated_messages(spark):
    v = envelope(event("insert", "r", DOC))
    rows = [(1, "t", 0, 1, None, None, v), (1, "t", 0, 1, None, None, v), (2, "t", 0, 2, None, None, v)]
    decoded = CH.decode(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(r["src_seq"] for r in CH.staged_rows(decoded).collect()) == [1, 2]
