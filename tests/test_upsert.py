"""The aggregate form of the document fold equals a sequential fold."""

import json
import re

import duckdb
from pyspark.sql import functions as F

from shelfkit.operators import changes as CH
from shelfkit.session import Workspace, work_dir
from shelfkit.sources.tables import Catalog
from tests.conftest import folder, rows_of

PLAIN = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
FIELDS = {"sku": "SKU", "sale_price": "Gia_Moi", "review_count": "Review_Count"}


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def event_of(value):
    outer = parse(value)
    if isinstance(outer, dict) and "payload" in outer:
        return parse(outer["payload"]) if isinstance(outer["payload"], str) else None
    return outer


def sequential(base):
    con = duckdb.connect()
    feed = con.execute(f"SELECT DISTINCT ON (src_seq) src_seq, msg_value FROM '{base}/book_feed.parquet' "
                       "ORDER BY src_seq").fetchall()
    state, last = {}, {}
    for doc_id, text in con.execute(f"SELECT doc_id, doc_json FROM '{base}/catalog_export.parquet'").fetchall():
        state[doc_id], last[doc_id] = json.loads(text), None
    for seq, value in feed:
        ev = event_of(value)
        if not isinstance(ev, dict):
            continue
        op, key = ev.get("operationType"), ev.get("documentKey")
        oid = key.get("_id", {}).get("$oid") if isinstance(key, dict) and isinstance(key.get("_id"), dict) else None
        if not isinstance(op, str) or not isinstance(oid, str):
            continue
        full = ev.get("fullDocument")
        if op == "insert" and oid not in state and isinstance(full, dict):
            state[oid], last[oid] = dict(full), seq
        elif op == "replace":
            state[oid], last[oid] = (dict(full) if isinstance(full, dict) else {}), seq
        elif op == "update" and oid in state:
            desc = ev.get("updateDescription") or {}
            state[oid].update(desc.get("updatedFields") or {})
            for name in desc.get("removedFields") or []:
                state[oid].pop(name, None)
            last[oid] = seq
        elif op == "update" and isinstance(full, dict):
            state[oid], last[oid] = dict(full), seq
        elif op == "delete" and oid in state:
            del state[oid]
            last.pop(oid, None)
    return state, last


def pick(doc, name):
    if name in doc:
        value = doc[name]
    else:
        value = next((v for k, v in doc.items() if k.lower() == name.lower()), None)
    if isinstance(value, dict) and len(value) == 1 and next(iter(value)) in (
            "$numberInt", "$numberLong", "$numberDouble"):
        value = next(iter(value.values()))
    return value


def as_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if isinstance(v, str) and PLAIN.match(v) else None


def as_int(v):
    d = as_double(v)
    return int(d) if d is not None and d == int(d) and -2**31 <= d < 2**31 else None


def test_merging_in_two_parts_equals_one(spark, data_root):
    cat = Catalog(spark, folder(data_root, "odd"))
    feed, table = cat.feed(), f"{work_dir(spark, 'two-parts')}/documents"
    middle = feed.selectExpr("percentile(src_seq, 0.5)").first()[0]
    CH.merge_changes(CH.decode(feed.where(F.col("src_seq") <= middle)), table, FIELDS, cat.export())
    CH.merge_changes(CH.decode(feed.where(F.col("src_seq") > middle)), table, FIELDS)
    got = CH.conformed_documents(CH.read_states(spark, table), FIELDS)
    want = CH.current_documents(CH.decode(feed), cat.export(), FIELDS)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_current_documents_match_sequential_fold(spark, data_root):
    base = folder(data_root, "odd")
    state, last = sequential(base)
    want = {k: (k, pick(d, "SKU") if isinstance(pick(d, "SKU"), str) else None,
                as_double(pick(d, "Gia_Moi")), as_int(pick(d, "Review_Count")), last.get(k))
            for k, d in state.items()}
    cat = Catalog(spark, base)
    got = {r[0]: tuple(r) for r in CH.current_documents(CH.decode(cat.feed()), cat.export(), FIELDS).collect()}
    assert got == want


def test_joins_are_planned_from_the_size_of_the_events(spark):
    # Made-up inserts of 1 KB that doesn't compress.
    text = F.concat(*[F.sha2(F.concat(F.lit(f"{i}-"), "id"), 512) for i in range(8)])
    event = F.concat(F.lit('{"operationType": "insert", "documentKey": {"_id": {"$oid": "'), "id",
                     F.lit('"}}, "fullDocument": {"SKU": "'), text, F.lit('"}}'))
    with Workspace(spark, "sizes") as work:
        feed = work.save(spark.range(2000).select(
            F.col("id").alias("src_seq"), event.alias("msg_value")))
        events = work.save(CH._events(CH.decode(feed)))
        assert events._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 500_000
