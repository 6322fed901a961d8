"""Jobs over the change feed and the collection export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfkit.functions import documents as D
from shelfkit.operators import changes as CH
from shelfkit.operators.activity import activity, add_activity, read_summaries
from shelfkit.session import materialize, work_dir
from shelfkit.sources.tables import Catalog
from shelfkit.sources.targets import TableStore
from shelfkit.spec import DOCUMENT_FIELDS, STAGING, STAGING_SCHEMA

# Messages per offset chunk when computing a running maximum per partition.
OFFSET_CHUNK = 65536


def decode_change_event(spark: SparkSession, base: str) -> DataFrame:
    """Every message decoded into operation, document id and presence of a document."""
    d = CH.decode(Catalog(spark, base).feed())
    return d.select("src_seq", "well_formed", "op", "doc_id", "has_document").distinct()


def insert_only_filter(spark: SparkSession, base: str) -> DataFrame:
    """Only the insert events of the feed, as the capture configuration keeps them."""
    d = CH.decode(Catalog(spark, base).feed())
    return CH.filter_operations(d).select("src_seq", "doc_id", "kafka_ts").distinct()


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """Inserted documents conformed to the 17 typed staging columns."""
    d = CH.decode(Catalog(spark, base).feed())
    return CH.staged_rows(d)


def snapshot_as_inserts(spark: SparkSession, base: str) -> DataFrame:
    """The exported collection as conformed insert events."""
    return CH.snapshot(Catalog(spark, base).export())


def snapshot_then_changes(spark: SparkSession, base: str) -> DataFrame:
    """Export and feed inserts merged, first occurrence of each document id."""
    cat = Catalog(spark, base)
    return CH.with_snapshot(cat.export(), CH.decode(cat.feed()))


def full_document_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each update event with a full document from the event or the export."""
    cat = Catalog(spark, base)
    out = CH.attach_documents(CH.decode(cat.feed()), cat.export())
    return out.select("src_seq", "doc_id", "document_source",
                      CH.sku_of(F.col("full_document")).alias("sku")).distinct()


def active_documents(spark: SparkSession, base: str) -> DataFrame:
    """Distinct documents that changed per day, week and month, from daily summaries."""
    folder = work_dir(spark, "activity")
    add_activity(CH.well_formed(CH.decode(Catalog(spark, base).feed())), folder)
    return activity(read_summaries(spark, folder))


def recover_lost_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose insert never arrived whole, restored from the first later message
    that carries them, and appended to a staging table."""
    cat = Catalog(spark, base)
    decoded = materialize(CH.decode(cat.feed()).select(
        "src_seq", "well_formed", "op", "doc_id", "has_document", F.to_json("document").alias("doc_json"),
        D.string_at(D.parse_json(F.col("msg_key")), "_id", "$oid").alias("key_id")))
    ids = F.explode(F.array_distinct(F.array_compact(F.array("doc_id", "key_id"))))
    named = decoded.select("src_seq", ids.alias("doc_id")).groupBy("doc_id").agg(F.min("src_seq").alias("first_seq"))
    held = cat.export().select("doc_id").unionByName(CH.inserted_documents(decoded).select("doc_id"))
    lost = named.join(held, "doc_id", "left_anti")
    whole = decoded.where("has_document").groupBy("doc_id").agg(F.min("src_seq").alias("recovered_seq"))
    texts = decoded.where("has_document").select(F.col("src_seq").alias("_seq"), "doc_json").join(
        lost.join(whole, "doc_id").select(F.col("recovered_seq").alias("_seq")), "_seq", "left_semi").dropDuplicates(["_seq"])
    found = CH.conform(texts.withColumn("document", D.parse_json(F.col("doc_json")))).select("_seq", *DOCUMENT_FIELDS)
    restored = materialize(lost.join(whole, "doc_id", "left").join(
        found, F.col("recovered_seq") == F.col("_seq"), "left").drop("_seq"))
    store = TableStore(spark, work_dir(spark, "recovered"))
    store.declare(STAGING, STAGING_SCHEMA)
    store.append(STAGING, restored.where("recovered_seq IS NOT NULL").withColumn("src_seq", F.col("recovered_seq")))
    return restored


def hot_documents(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The documents receiving the most messages: the hot keys of the feed."""
    d = CH.well_formed(CH.decode(Catalog(spark, base).feed())).select("src_seq", "doc_id", "op").distinct()
    counts = d.groupBy("doc_id").agg(F.count(F.lit(1)).alias("messages"),
                                     F.count_if(F.col("op") == "update").alias("updates"))
    ranked = counts.orderBy(F.col("messages").desc(), F.col("doc_id").asc()).limit(top)
    w = Window.orderBy(F.col("messages").desc(), F.col("doc_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id",
                         F.col("messages").cast("long"), F.col("updates").cast("long"))


_IGNORED = ("update", "replace", "delete")


def ignored_source_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the updates, replaces and deletes insert-only capture drops."""
    d = CH.filter_operations(CH.decode(Catalog(spark, base).feed()), _IGNORED).select(
        "src_seq", "doc_id", "op").distinct()
    return d.groupBy("doc_id").agg(
        F.count_if(F.col("op") == "update").cast("long").alias("updates"),
        F.count_if(F.col("op") == "replace").cast("long").alias("replaces"),
        F.count_if(F.col("op") == "delete").cast("long").alias("deletes"),
        F.max_by("op", "src_seq").alias("last_op"))


def source_deletes_pending(spark: SparkSession, base: str) -> DataFrame:
    """Documents deleted at the source whose books stay because deletes never propagate."""
    cat = Catalog(spark, base)
    d = CH.decode(cat.feed())
    deletes = CH.filter_operations(d, ("delete",)).groupBy("doc_id").agg(
        F.min("kafka_ts").alias("deleted_at"))
    exp = cat.export().select(F.col("doc_id").alias("_e_id"),
                              CH.sku_of(D.parse_json(F.col("doc_json"))).alias("_e_sku"))
    ins = CH.inserted_documents(d).groupBy("doc_id").agg(
        F.min_by(CH.sku_of(F.col("document")), F.col("src_seq")).alias("_i_sku"))
    ins = ins.withColumnRenamed("doc_id", "_i_id")
    out = (deletes.join(exp, deletes["doc_id"] == exp["_e_id"], "left")
           .join(ins, deletes["doc_id"] == ins["_i_id"], "left")
           .where(F.col("_e_id").isNotNull() | F.col("_i_id").isNotNull()))
    sku = F.when(F.col("_e_id").isNotNull(), F.col("_e_sku")).otherwise(F.col("_i_sku"))
    return out.select("doc_id", sku.alias("sku"), "deleted_at")


def snapshot_feed_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Documents both exported and inserted through the feed."""
    cat = Catalog(spark, base)
    ins = CH.filter_operations(CH.decode(cat.feed())).select("src_seq", "doc_id").distinct().groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("inserts"), F.min("src_seq").alias("first_insert_seq"))
    return ins.join(cat.export().select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", "inserts", "first_insert_seq")


def redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    """Identical message values delivered under different sequence numbers.

    Values are told apart by their SHA-256 digest; only the first message of each
    repeated one is read again, for its document id."""
    sent = Catalog(spark, base).feed().where(F.col("msg_value").isNotNull())
    digests = sent.select("src_seq", F.sha2("msg_value", 256).alias("digest")).distinct()
    groups = digests.groupBy("digest").agg(F.min("src_seq").alias("first_seq"), F.max("src_seq").alias("last_seq"),
                                           F.count(F.lit(1)).alias("copies"))
    repeated = groups.where(F.col("copies") >= 2).drop("digest")
    oid = D.string_at(D.event_variant(F.col("msg_value")), "documentKey", "_id", "$oid")
    first = sent.join(repeated, sent["src_seq"] == repeated["first_seq"])
    return first.select("first_seq", "last_seq", "copies", oid.alias("doc_id")).distinct()


def conform_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Per staging column: inserted documents with the field present, and those
    whose value cannot be conformed to the column's type."""
    d = CH.inserted_documents(CH.decode(Catalog(spark, base).feed()))
    m = d.select("src_seq", D.as_map(F.col("document")).alias("m"))
    types = D.staging_types()
    flags = []
    for col, name in DOCUMENT_FIELDS.items():
        v = D.field_ci(F.col("m"), name)
        present = D.present(v)
        flags += [present.alias(f"p_{col}"), (present & D.conform_value(v, types[col]).isNull()).alias(f"u_{col}")]
    per_msg = m.select("src_seq", *flags).distinct()
    row = per_msg.agg(*[F.count_if(F.col(c)).alias(c) for c in per_msg.columns if c != "src_seq"])
    stack = ", ".join(f"'{c}', p_{c}, u_{c}" for c in DOCUMENT_FIELDS)
    return row.select(F.expr(f"stack({len(DOCUMENT_FIELDS)}, {stack}) as (column_name, present, uncastable)"))


def changed_fields_summary(spark: SparkSession, base: str) -> DataFrame:
    """Which document fields update events set or remove, and how often."""
    changes = CH.field_changes(CH.decode(Catalog(spark, base).feed()))
    per_msg = changes.select("src_seq", "field", "removed").distinct()
    return per_msg.groupBy("field").agg(
        F.count_if(~F.col("removed")).cast("long").alias("updated"),
        F.count_if(F.col("removed")).cast("long").alias("removed"))


# Kinds of JSON value by the type that the parser gives them; other types are numbers.
JSON_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def document_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the exported and the inserted or replaced documents, the kinds
    of value it takes, in how many documents, and when it was first and last seen."""
    def fields(doc_map: Column) -> Column:
        kinds = F.create_map(*[F.lit(x) for pair in JSON_KINDS.items() for x in pair])
        return F.transform(F.map_entries(doc_map), lambda e: F.struct(e["key"].alias("field"), F.coalesce(
            kinds[F.regexp_extract(D.vtype(e["value"]), "^[A-Z]+", 0)], F.lit("number")).alias("kind")))

    cat = Catalog(spark, base)
    sent = CH.filter_operations(CH.decode(cat.feed()), ("insert", "replace")).where("has_document").select(
        "src_seq", F.col("kafka_ts").alias("seen"), fields(F.col("document_map")).alias("fields")).distinct()
    exported = cat.export().select(F.col("exported_at").alias("seen"),
                                   fields(D.as_map(D.parse_json(F.col("doc_json")))).alias("fields"))
    return sent.drop("src_seq").unionByName(exported).select("seen", F.inline("fields")).groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("documents"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def partition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: rows, distinct messages, replays, offset and time range."""
    feed = Catalog(spark, base).feed()
    per_msg = feed.groupBy("kafka_partition", "src_seq").agg(F.count(F.lit(1)).alias("_copies"))
    msgs = per_msg.groupBy("kafka_partition").agg(F.sum("_copies").alias("rows"),
                                                  F.count(F.lit(1)).alias("messages"))
    bounds = feed.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
    out = msgs.join(bounds, "kafka_partition")
    return out.select("kafka_partition", F.col("rows").cast("long"), F.col("messages").cast("long"),
                      (F.col("rows") - F.col("messages")).cast("long").alias("replayed"),
                      "min_offset", "max_offset", "first_ts", "last_ts")


def running_prior_max(df: DataFrame, part: str, order: str, value: str, out: str,
                      chunk: int = OFFSET_CHUNK) -> DataFrame:
    """``out`` = max of ``value`` over earlier rows (smaller ``order``) of the same ``part``.

    A window over a whole partition would put it in one task, so the order
    range is cut into chunks of ``chunk`` values: each row takes the maximum
    within its chunk from a window over that chunk, and the maximum of all
    earlier chunks from a small per-chunk table.
    """
    c = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    per_chunk = c.groupBy(part, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(part, "_chunk", F.max("_cmax").over(before).alias("_prefix"))
    within = Window.partitionBy(part, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local", F.max(value).over(within))
    joined = local.join(prefix, [part, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_prefix")).drop("_chunk", "_local", "_prefix")


def late_arrivals(spark: SparkSession, base: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Messages whose time lags earlier messages of their partition by over ten minutes."""
    msgs = Catalog(spark, base).feed().select(
        "src_seq", "kafka_partition", "kafka_offset", "kafka_ts").distinct()
    with_prior = running_prior_max(msgs, "kafka_partition", "kafka_offset", "kafka_ts", "prior_max")
    lag = (F.unix_micros("prior_max") - F.unix_micros("kafka_ts")) / F.lit(1e6)
    return (with_prior.withColumn("lateness_seconds", lag)
            .where(F.col("lateness_seconds") > threshold_seconds)
            .select("src_seq", "kafka_partition", "kafka_offset", "lateness_seconds"))


# Decoded messages, one per src_seq, in DuckDB's JSON functions.
EVENTS_CTE = """
m AS (SELECT DISTINCT ON (src_seq) * FROM book_feed),
p AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS mv FROM m),
q AS (SELECT *, CASE WHEN json_type(mv) = 'OBJECT' AND json_exists(mv, '$.payload')
                     THEN json_extract_string(mv, '$.payload') ELSE mv END AS ev0 FROM p),
e AS (SELECT *, CASE WHEN json_valid(ev0) AND json_type(ev0) = 'OBJECT' THEN ev0 END AS ev FROM q),
d AS (SELECT *, coalesce(json_type(ev, '$.operationType') = 'VARCHAR'
                 AND json_type(ev, '$.documentKey._id."$oid"') = 'VARCHAR', false) AS wf FROM e),
events AS (SELECT src_seq, kafka_partition, kafka_offset, kafka_ts, msg_value, wf AS well_formed,
                  CASE WHEN wf THEN json_extract_string(ev, '$.operationType') END AS op,
                  CASE WHEN wf THEN json_extract_string(ev, '$.documentKey._id."$oid"') END AS doc_id,
                  coalesce(wf AND json_type(ev, '$.fullDocument') = 'OBJECT', false) AS has_document,
                  ev
           FROM d)
"""

DECODE_CHANGE_EVENT_SQL = f"WITH {EVENTS_CTE} SELECT src_seq, well_formed, op, doc_id, has_document FROM events"

INSERT_ONLY_FILTER_SQL = f"""WITH {EVENTS_CTE}
SELECT src_seq, doc_id, kafka_ts FROM events WHERE well_formed AND op = 'insert'"""

HOT_DOCUMENTS_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT doc_id, count(*) AS messages, count(*) FILTER (WHERE op = 'update') AS updates
      FROM events WHERE well_formed GROUP BY doc_id)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, doc_id) AS INTEGER) AS rank, doc_id, messages, updates
FROM c ORDER BY messages DESC, doc_id LIMIT 20"""

IGNORED_SOURCE_CHANGES_SQL = f"""WITH {EVENTS_CTE}
SELECT doc_id, count(*) FILTER (WHERE op = 'update') AS updates,
       count(*) FILTER (WHERE op = 'replace') AS replaces,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       arg_max(op, src_seq) AS last_op
FROM events WHERE well_formed AND op IN ('update', 'replace', 'delete') GROUP BY doc_id"""

SNAPSHOT_FEED_OVERLAP_SQL = f"""WITH {EVENTS_CTE}
SELECT doc_id, count(*) AS inserts, min(src_seq) AS first_insert_seq
FROM events WHERE well_formed AND op = 'insert' AND doc_id IN (SELECT doc_id FROM catalog_export)
GROUP BY doc_id"""

REDELIVERED_MESSAGES_SQL = f"""WITH {EVENTS_CTE}
SELECT min(src_seq) AS first_seq, max(src_seq) AS last_seq, count(*) AS copies,
       any_value(CASE WHEN json_type(ev, '$.documentKey._id."$oid"') = 'VARCHAR'
                      THEN json_extract_string(ev, '$.documentKey._id."$oid"') END) AS doc_id
FROM events WHERE msg_value IS NOT NULL GROUP BY msg_value HAVING count(*) >= 2"""

CHANGED_FIELDS_SUMMARY_SQL = f"""WITH {EVENTS_CTE},
u AS (SELECT src_seq, ev FROM events WHERE well_formed AND op = 'update'),
s AS (SELECT DISTINCT src_seq, unnest(json_keys(ev, '$.updateDescription.updatedFields')) AS field FROM u
      WHERE json_type(ev, '$.updateDescription.updatedFields') = 'OBJECT'),
r AS (SELECT DISTINCT src_seq, unnest(CAST(json_extract(ev, '$.updateDescription.removedFields') AS VARCHAR[]))
      AS field FROM u WHERE json_type(ev, '$.updateDescription.removedFields') = 'ARRAY'),
f AS (SELECT field, 1 AS upd, 0 AS rem FROM s UNION ALL SELECT field, 0, 1 FROM r)
SELECT field, CAST(sum(upd) AS BIGINT) AS updated, CAST(sum(rem) AS BIGINT) AS removed FROM f GROUP BY field"""

PARTITION_SUMMARY_SQL = """
SELECT kafka_partition, count(*) AS rows, count(DISTINCT src_seq) AS messages,
       count(*) - count(DISTINCT src_seq) AS replayed, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM book_feed GROUP BY kafka_partition"""

LATE_ARRIVALS_SQL = """
WITH m AS (SELECT DISTINCT ON (src_seq) src_seq, kafka_partition, kafka_offset, kafka_ts FROM book_feed),
w AS (SELECT *, max(kafka_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT src_seq, kafka_partition, kafka_offset,
       (epoch_us(prior_max) - epoch_us(kafka_ts)) / 1e6 AS lateness_seconds
FROM w WHERE epoch_us(prior_max) - epoch_us(kafka_ts) > 600000000"""


def _conformed_sql(docs: str, keep: str) -> str:
    """SQL conforming the documents of ``docs`` (columns ``_key``, ``d``, plus
    ``keep``) to the staging columns: field names matched ignoring case with
    the exact spelling first, wrapped numbers unwrapped, typed by the rules of
    :mod:`shelfkit.functions.documents`."""
    plain = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
    names = ", ".join(f"('{col}', '{name}', '{D.staging_types()[col]}')"
                      for col, name in DOCUMENT_FIELDS.items())
    cols = ", ".join(f"max(CASE WHEN col = '{c}' THEN {{v}} END) AS {c}" for c in DOCUMENT_FIELDS)
    conv = {
        "string": "CASE WHEN json_type(u) = 'VARCHAR' THEN json_extract_string(u, '$') END",
        "double": f"""CASE WHEN json_type(u) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(u AS VARCHAR) AS DOUBLE)
                     WHEN json_type(u) = 'VARCHAR' AND regexp_matches(json_extract_string(u, '$'), {plain})
                     THEN CAST(json_extract_string(u, '$') AS DOUBLE) END""",
    }
    return f"""
cf_f(col, name, typ) AS (VALUES {names}),
cf_k AS (SELECT _key, unnest(json_keys(d)) AS key, generate_subscripts(json_keys(d), 1) AS pos, d FROM {docs}),
cf_m AS (SELECT k._key, f.col, f.typ, k.key, k.d,
             row_number() OVER (PARTITION BY k._key, f.col ORDER BY (k.key = f.name) DESC, k.pos) AS rn
      FROM cf_k k JOIN cf_f f ON lower(k.key) = lower(f.name)),
cf_v AS (SELECT _key, col, typ, json_extract(d, '$."' || replace(key, '"', '\\"') || '"') AS raw FROM cf_m WHERE rn = 1),
cf_w AS (SELECT _key, col, typ, raw,
             coalesce(json_extract(raw, '$."$numberInt"'), json_extract(raw, '$."$numberLong"'),
                      json_extract(raw, '$."$numberDouble"'), raw) AS u FROM cf_v),
cf_t AS (SELECT _key, col, raw, CASE typ WHEN 'string' THEN ({conv["string"]})
                                WHEN 'double' THEN CAST(({conv["double"]}) AS VARCHAR)
                                ELSE CASE WHEN ({conv["double"]}) = floor(({conv["double"]}))
                                               AND ({conv["double"]}) BETWEEN -2147483648 AND 2147483647
                                          THEN CAST(CAST(({conv["double"]}) AS BIGINT) AS VARCHAR) END END AS val
      FROM cf_w),
cf_p AS (SELECT _key, {cols.format(v="val")} FROM cf_t GROUP BY _key),
out AS (SELECT {keep}, {", ".join(
        f"CAST(p.{c} AS {'DOUBLE' if D.staging_types()[c] == 'double' else 'INTEGER' if D.staging_types()[c] == 'int' else 'VARCHAR'}) AS {c}"
        for c in DOCUMENT_FIELDS)}
        FROM {docs} LEFT JOIN cf_p p ON {docs}._key = p._key)"""


CONFORM_SCHEMA_SQL = f"""WITH {EVENTS_CTE},
docs AS (SELECT src_seq AS _key, src_seq, doc_id, json_extract(ev, '$.fullDocument') AS d
         FROM events WHERE well_formed AND op = 'insert' AND has_document),
{_conformed_sql("docs", "docs.src_seq, docs.doc_id")}
SELECT * FROM out"""

SNAPSHOT_AS_INSERTS_SQL = f"""WITH
docs AS (SELECT doc_id AS _key, doc_id, exported_at,
                CASE WHEN json_valid(doc_json) THEN CAST(doc_json AS JSON) END AS d FROM catalog_export),
{_conformed_sql("docs", "docs.doc_id, 'insert' AS op, docs.exported_at")}
SELECT * FROM out"""

CONFORM_REJECTS_SQL = f"""WITH {EVENTS_CTE},
docs AS (SELECT src_seq AS _key, json_extract(ev, '$.fullDocument') AS d
         FROM events WHERE well_formed AND op = 'insert' AND has_document),
{_conformed_sql("docs", "docs._key")}
SELECT f.col AS column_name,
       count(t._key) FILTER (WHERE json_type(t.raw) <> 'NULL') AS present,
       count(t._key) FILTER (WHERE json_type(t.raw) <> 'NULL' AND t.val IS NULL) AS uncastable
FROM cf_f f LEFT JOIN cf_t t ON f.col = t.col GROUP BY f.col"""

_CANDIDATES_SQL = f"""WITH {EVENTS_CTE},
cand AS (
  SELECT doc_id, 'export' AS origin, CAST(NULL AS BIGINT) AS src_seq, 0 AS rk,
         CASE WHEN json_valid(doc_json) THEN CAST(doc_json AS JSON) END AS d FROM catalog_export
  UNION ALL
  SELECT doc_id, 'feed', src_seq, 1, json_extract(ev, '$.fullDocument')
  FROM events WHERE well_formed AND op = 'insert' AND has_document),
docs AS (SELECT doc_id || '|' || coalesce(CAST(src_seq AS VARCHAR), '-') AS _key, * FROM cand),
{_conformed_sql("docs", "docs.doc_id, docs.origin, docs.src_seq, docs.rk")}
"""

SNAPSHOT_THEN_CHANGES_SQL = f"""{_CANDIDATES_SQL}
SELECT doc_id, origin, src_seq, sku FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY rk, src_seq) AS rn FROM out) x
WHERE rn = 1"""

FULL_DOCUMENT_LOOKUP_SQL = f"""WITH {EVENTS_CTE},
upd AS (SELECT e.src_seq, e.doc_id,
               CASE WHEN json_type(e.ev, '$.fullDocument') = 'OBJECT' THEN 'event'
                    WHEN x.doc_id IS NOT NULL THEN 'export' END AS document_source,
               CASE WHEN json_type(e.ev, '$.fullDocument') = 'OBJECT' THEN json_extract(e.ev, '$.fullDocument')
                    WHEN x.doc_id IS NOT NULL AND json_valid(x.doc_json) THEN CAST(x.doc_json AS JSON) END AS d
        FROM events e LEFT JOIN catalog_export x ON e.doc_id = x.doc_id
        WHERE e.well_formed AND e.op = 'update'),
docs AS (SELECT src_seq AS _key, * FROM upd),
{_conformed_sql("docs", "docs.src_seq, docs.doc_id, docs.document_source")}
SELECT src_seq, doc_id, document_source, sku FROM out"""

SOURCE_DELETES_PENDING_SQL = f"""{_CANDIDATES_SQL},
del AS (SELECT doc_id, min(kafka_ts) AS deleted_at FROM events WHERE well_formed AND op = 'delete'
        GROUP BY doc_id),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY rk, src_seq) AS rn
                          FROM out) x WHERE rn = 1)
SELECT del.doc_id, firsts.sku, del.deleted_at FROM del JOIN firsts ON del.doc_id = firsts.doc_id"""


def capture_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of message time, how long well-formed events took from the
    change at the source (``clusterTime``) to the topic (``kafka_ts``): a
    monitor of capture latency.  Events without a cluster time are left out.
    """
    d = CH.well_formed(CH.decode(Catalog(spark, base).feed())).where(F.col("cluster_time").isNotNull())
    lag_us = F.unix_micros("kafka_ts") - F.unix_micros("cluster_time")
    per_hour = d.select("src_seq", F.window("kafka_ts", "1 hour")["start"].alias("window_start"),
                        lag_us.alias("lag_us")).distinct()
    agg = per_hour.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("lag_us").alias("_sum"),
        F.min("lag_us").alias("_min"), F.max("lag_us").alias("_max"))
    return agg.select("window_start", "messages",
                      (F.col("_sum") / F.col("messages") / F.lit(1e6)).alias("avg_lag_seconds"),
                      (F.col("_min") / F.lit(1e6)).alias("min_lag_seconds"),
                      (F.col("_max") / F.lit(1e6)).alias("max_lag_seconds"))


CAPTURE_LAG_SQL = f"""WITH {EVENTS_CTE},
l AS (SELECT date_trunc('hour', kafka_ts) AS window_start,
             epoch_us(kafka_ts) - epoch_us(to_timestamp(CAST(json_extract(ev, '$.clusterTime."$timestamp".t')
                                                              AS BIGINT))) AS lag_us
      FROM events WHERE well_formed
        AND json_extract(ev, '$.clusterTime."$timestamp".t') IS NOT NULL
        AND json_type(ev, '$.clusterTime."$timestamp".t') <> 'NULL')
SELECT window_start, count(*) AS messages,
       CAST(sum(lag_us) AS DOUBLE) / count(*) / 1e6 AS avg_lag_seconds,
       min(lag_us) / 1e6 AS min_lag_seconds, max(lag_us) / 1e6 AS max_lag_seconds
FROM l GROUP BY window_start"""

DOCUMENT_FIELD_PROFILE_SQL = f"""WITH {EVENTS_CTE},
docs AS (SELECT kafka_ts AS seen, json_extract(ev, '$.fullDocument') AS d FROM events
         WHERE well_formed AND op IN ('insert', 'replace') AND has_document
         UNION ALL SELECT exported_at, CAST(doc_json AS JSON) FROM catalog_export
         WHERE json_valid(doc_json) AND json_type(doc_json) = 'OBJECT'),
f AS (SELECT seen, d, unnest(json_keys(d)) AS field FROM docs),
k AS (SELECT seen, field, json_type(d, '$."' || field || '"') AS typ FROM f)
SELECT field, CASE typ WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       count(*) AS documents, min(seen) AS first_seen, max(seen) AS last_seen
FROM k GROUP BY ALL"""
