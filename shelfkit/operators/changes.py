"""Change capture: decode feed messages, filter operations, conform documents,
merge the collection snapshot with the feed, and fold changes into the
current state of each document.

A feed dump may repeat messages verbatim (same ``src_seq``).  Decoding keeps
such copies; each job removes them with ``distinct`` once it has picked the few
columns it needs, so message texts are never shuffled or sorted.  Redelivered
messages (same value, new ``src_seq``) are separate messages and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkit.functions import documents as D
from shelfkit.session import Workspace
from shelfkit.spec import DOCUMENT_FIELDS

INSERT_ONLY = ("insert",)

# Messages that a task decodes and keeps, where a feed is dealt out evenly.
MESSAGES_PER_TASK = 25_000


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a table with fewer splits than the cluster has cores over
    all cores, so that a feed in one small file isn't parsed by one task.  A table
    with more splits keeps them and isn't shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def deal_evenly(df: DataFrame, key: str) -> DataFrame:
    """Deal rows over partitions of about ``MESSAGES_PER_TASK`` at most, and no fewer than
    a shuffle has by default.  The count reads no column."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // MESSAGES_PER_TASK)), key)


def decode(feed: DataFrame, evenly: bool = False) -> DataFrame:
    """Decode each message: the event as a variant plus ``well_formed``,
    ``op``, ``doc_id``, ``document``, ``has_document`` and ``cluster_time``.

    A message is well formed when it parses, its event parses as an object,
    and the event has a string ``operationType`` and a string
    ``documentKey._id.$oid``.  ``op`` and ``doc_id`` are NULL otherwise.

    The JSON is parsed inside a generator over a one-element array: filters
    on the decoded fields cannot be pushed below a generator, so each message
    is parsed exactly once however many later expressions use the event.

    ``evenly`` deals all messages over partitions of limited size first, for callers
    that keep the decoded rows: a file may hold all its rows in one block, which one
    task reads however many splits the file has.  A larger feed gets more partitions,
    not larger ones.
    """
    dealt = deal_evenly(feed, "src_seq") if evenly else spread(feed, "src_seq")
    parsed = dealt.select("*", F.inline(F.array(F.struct(
        D.event_variant(F.col("msg_value")).alias("event")))))
    op = D.string_at(F.col("event"), "operationType")
    oid = D.string_at(F.col("event"), "documentKey", "_id", "$oid")
    well = op.isNotNull() & oid.isNotNull()
    doc_map = F.try_variant_get(F.col("event"), "$.fullDocument", "map<string,variant>")
    cluster = F.try_variant_get(F.col("event"), "$.clusterTime['$timestamp'].t", "bigint")
    fields = parsed.select("*", F.inline(F.array(F.struct(
        well.alias("well_formed"), F.when(well, op).alias("op"), F.when(well, oid).alias("doc_id"),
        F.when(well, doc_map).alias("document_map"),
        F.when(well, F.timestamp_seconds(cluster)).alias("cluster_time")))))
    return (fields.withColumn("has_document", F.col("document_map").isNotNull())
            .withColumn("document", F.when(F.col("has_document"),
                                           F.try_variant_get(F.col("event"), "$.fullDocument", "variant"))))


def well_formed(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("well_formed"))


def malformed(decoded: DataFrame) -> DataFrame:
    """Messages to quarantine: the sequence number and the raw value."""
    return decoded.where(~F.col("well_formed")).select("src_seq", "kafka_partition", "kafka_offset",
                                                       "kafka_ts", "msg_value").distinct()


def filter_operations(decoded: DataFrame, ops: tuple[str, ...] = INSERT_ONLY) -> DataFrame:
    """Well-formed events whose ``operationType`` is one of ``ops`` (exact, case-sensitive)."""
    return decoded.where(F.col("well_formed") & F.col("op").isin(*ops))


def conform(df: DataFrame, doc_col: str = "document",
            fields: dict[str, str] | None = None) -> DataFrame:
    """Add the typed staging columns of each row's document.

    Field names are matched ignoring case (the exact spelling wins), wrapped
    numbers are unwrapped, and values that do not fit the column's type,
    JSON nulls and missing fields become NULL.
    """
    if doc_col == "document" and "document_map" in df.columns:
        doc_map = F.col("document_map")
    else:
        doc_map = D.as_map(F.col(doc_col))
    with_map = df.select("*", F.inline(F.array(F.struct(
        doc_map.alias("_doc_map"), D.lowered_keys(doc_map).alias("_doc_keys")))))
    cols = D.conformed_columns(F.col("_doc_map"), fields, F.col("_doc_keys"))
    return with_map.select("*", *cols).drop("_doc_map", "_doc_keys")


def inserted_documents(decoded: DataFrame) -> DataFrame:
    """Well-formed inserts carrying a document object."""
    return filter_operations(decoded).where(F.col("has_document"))


def staged_rows(decoded: DataFrame) -> DataFrame:
    """Flat staging rows of the inserted documents: ``src_seq`` plus the 17 columns."""
    conformed = conform(inserted_documents(decoded))
    return conformed.select("src_seq", "doc_id", *DOCUMENT_FIELDS.keys()).distinct()


def sku_of(doc: Column) -> Column:
    """The document's SKU field (name matched ignoring case) when it is a JSON string."""
    return D.to_string(D.field_ci(D.as_map(doc), DOCUMENT_FIELDS["sku"]))


def snapshot(export: DataFrame) -> DataFrame:
    """The exported collection as insert events conformed to the staging columns."""
    docs = export.select("doc_id", "exported_at", D.parse_json(F.col("doc_json")).alias("document"))
    conformed = conform(docs)
    return conformed.select("doc_id", F.lit("insert").alias("op"), "exported_at",
                            *DOCUMENT_FIELDS.keys())


def with_snapshot(export: DataFrame, decoded: DataFrame) -> DataFrame:
    """Export and feed inserts as one feed of documents, first occurrence per id.

    The export wins; otherwise the insert with the smallest ``src_seq``.  The
    winner per id is chosen with ``min_by`` over a combining aggregate, so a
    document inserted many times is not gathered in one task.
    """
    exp = export.select("doc_id", F.lit(0).alias("_rank"), F.lit(None).cast("long").alias("src_seq"),
                        D.parse_json(F.col("doc_json")).alias("document"))
    ins = inserted_documents(decoded).select("doc_id", F.lit(1).alias("_rank"), "src_seq", "document")
    cand = exp.unionByName(ins).withColumn("sku", sku_of(F.col("document"))).drop("document")
    order = F.struct(F.col("_rank"), F.coalesce(F.col("src_seq"), F.lit(-1)))
    first = cand.groupBy("doc_id").agg(F.min_by(F.struct("_rank", "src_seq", "sku"), order).alias("w"))
    return first.select("doc_id",
                        F.when(F.col("w._rank") == 0, F.lit("export")).otherwise(F.lit("feed")).alias("origin"),
                        F.col("w.src_seq").alias("src_seq"), F.col("w.sku").alias("sku"))


def attach_documents(decoded: DataFrame, export: DataFrame, ops: tuple[str, ...] = ("update",)
                     ) -> DataFrame:
    """Give each event of ``ops`` a full document: its own ``fullDocument`` when
    it is an object, else the exported document of the same id.

    Only events without a document of their own are joined with the export,
    so the (often hot) documents that carry one never go through that join.
    """
    events = filter_operations(decoded, ops)
    own = (events.where(F.col("has_document"))
           .withColumn("document_source", F.lit("event"))
           .withColumn("full_document", F.col("document")))
    exp = export.select(F.col("doc_id").alias("_exp_id"), F.col("doc_json").alias("_exp_json"))
    missing = events.where(~F.col("has_document"))
    looked_up = (missing.join(exp, missing["doc_id"] == exp["_exp_id"], "left")
                 .withColumn("document_source", F.when(F.col("_exp_id").isNotNull(), F.lit("export")))
                 .withColumn("full_document", F.when(F.col("_exp_id").isNotNull(),
                                                     D.parse_json(F.col("_exp_json"))))
                 .drop("_exp_id", "_exp_json"))
    return own.unionByName(looked_up)


def _changes(updates: DataFrame, desc: Column) -> DataFrame:
    set_map = F.try_variant_get(desc, "$.updatedFields", "map<string,variant>")
    removed = F.try_variant_get(desc, "$.removedFields", "array<string>")
    sets = updates.select("doc_id", "src_seq", F.explode(set_map).alias("field", "value")).withColumn(
        "removed", F.lit(False))
    rems = updates.select("doc_id", "src_seq", F.explode(removed).alias("field")).withColumn(
        "value", F.lit(None).cast("variant")).withColumn("removed", F.lit(True))
    return sets.unionByName(rems)


def field_changes(decoded: DataFrame) -> DataFrame:
    """One row per update event and field it sets or removes:
    ``(doc_id, src_seq, field, value variant, removed)``."""
    updates = filter_operations(decoded, ("update",))
    return _changes(updates, F.try_variant_get(F.col("event"), "$.updateDescription", "variant"))


_RESETS = ("delete", "replace")
_CREATES = ("insert", "update")


# Parts that the events of one document are dealt over where they meet its last reset.
HOT_PARTS = 32

# Parts of the current-documents table, the unit that a merge rewrites.
TABLE_PARTS = 64


def apply_changes(decoded: DataFrame, export: DataFrame, fields: dict[str, str]) -> DataFrame:
    """State of every document after applying events over earlier documents: an
    export, or what this function returned for the events before.

    Events apply in ``src_seq`` order per document: insert sets the document
    unless it exists; replace sets it; update sets ``updatedFields`` and drops
    ``removedFields`` (on an absent document it takes ``fullDocument`` when
    that is an object); delete removes it.

    The fold is rewritten as aggregates so that a document receiving a large
    share of all events never lands in one task:

    * the last delete or replace (the anchor) fixes the state after it;
    * after a delete (or with no anchor and no export) the first insert or
      update carrying a document creates the base; otherwise the base is the
      replace's document or the exported one;
    * each field's final value is its last update when that update follows
      the base, else the base's value.  Updates are reduced to the last one
      per (document, field) before any join.

    ``fields`` maps output columns to document field names; only those fields
    (matched ignoring case) are carried.  Returns ``doc_id``, ``doc_json`` with
    those fields and ``last_src_seq``.
    """
    with Workspace(decoded.sparkSession, "changes") as work:
        return work.keep(_applied(work.save(_events(decoded)), export, fields))


def _events(decoded: DataFrame) -> DataFrame:
    """What :func:`_applied` needs of the well-formed events."""
    return well_formed(decoded).select(
        "doc_id", "src_seq", "op", "has_document", F.to_json("document").alias("doc_json"),
        F.to_json(F.try_variant_get(F.col("event"), "$.updateDescription", "variant")).alias("upd_json"))


def _applied(ev: DataFrame, export: DataFrame, fields: dict[str, str]) -> DataFrame:
    """:func:`apply_changes` for events that have been written to a table.  Spark plans the
    joins from the table's size; what it estimates for decoded messages is far too small,
    and makes it broadcast whole documents."""
    if "last_src_seq" not in export.columns:
        export = export.withColumn("last_src_seq", F.lit(None).cast("long"))
    lowered = [n.lower() for n in fields.values()]

    anchors = ev.where(F.col("op").isin(*_RESETS)).groupBy("doc_id").agg(
        F.max_by(F.struct("src_seq", "op"), "src_seq").alias("_a"))
    anchors = anchors.select("doc_id", F.col("_a.src_seq").alias("a_seq"), F.col("_a.op").alias("a_op"))

    creators = ev.where(F.col("op").isin(*_CREATES) & F.col("has_document")).select(
        "doc_id", "src_seq", F.pmod("src_seq", F.lit(HOT_PARTS)).cast("int").alias("_part"))
    # Spark would judge these rows by their size before they are multiplied, and broadcast them.
    resets = anchors.select("doc_id", "a_seq", F.explode(F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).alias("_part")).hint("merge")
    after = creators.join(resets, ["doc_id", "_part"], "left").where(
        F.col("src_seq") > F.coalesce(F.col("a_seq"), F.lit(-1)))
    first_creator = after.groupBy("doc_id").agg(F.min("src_seq").alias("c_seq"))

    exported = export.select("doc_id", F.lit(True).alias("exported"), F.col("last_src_seq").alias("_before"))
    ids = ev.select("doc_id").unionByName(export.select("doc_id")).distinct()
    b = (ids.join(anchors, "doc_id", "left").join(exported, "doc_id", "left")
         .join(first_creator, "doc_id", "left"))
    base_seq = (F.when(F.col("a_op") == "replace", F.col("a_seq"))
                .when(F.col("a_op").isNull() & F.col("exported").isNotNull(), F.lit(None))
                .otherwise(F.col("c_seq")))
    from_export = F.col("a_op").isNull() & F.col("exported").isNotNull()
    bases = b.select("doc_id", base_seq.cast("long").alias("base_seq"),
                     F.coalesce(from_export, F.lit(False)).alias("from_export"), "_before")
    bases = bases.where(F.col("from_export") | F.col("base_seq").isNotNull())

    event_docs = ev.select(F.col("src_seq").alias("_bs"), F.col("doc_json").alias("_ev_doc"))
    export_docs = export.select(F.col("doc_id").alias("_xid"), F.col("doc_json").alias("_x_doc"))
    with_docs = (bases.join(event_docs, bases["base_seq"] == event_docs["_bs"], "left")
                 .join(export_docs, bases["doc_id"] == export_docs["_xid"], "left"))
    base_doc = F.when(F.col("from_export"), F.col("_x_doc")).otherwise(F.col("_ev_doc"))
    base_map = D.as_map(D.parse_json(base_doc))
    keep = F.map_filter(base_map, lambda k, v: F.lower(k).isin(*lowered))
    base_fields = with_docs.select("doc_id", F.explode(keep).alias("key", "value")).select(
        "doc_id", "key", F.to_json("value").alias("value"), F.lit(False).alias("removed"),
        F.lit(0).alias("prio"))

    updates = ev.where(F.col("op") == "update")
    changes = _changes(updates, D.parse_json(F.col("upd_json"))).where(F.lower("field").isin(*lowered))
    last = changes.groupBy("doc_id", "field").agg(
        F.max_by(F.struct(F.to_json("value").alias("value"), "removed"), "src_seq").alias("_l"),
        F.max("src_seq").alias("_ls"))
    applied = last.join(bases.select("doc_id", "base_seq"), "doc_id").where(
        F.col("_ls") > F.coalesce(F.col("base_seq"), F.lit(-1)))
    upd_fields = applied.select("doc_id", F.col("field").alias("key"), F.col("_l.value").alias("value"),
                                F.col("_l.removed").alias("removed"), F.lit(1).alias("prio"))

    final = base_fields.unionByName(upd_fields).groupBy("doc_id", "key").agg(
        F.max_by(F.struct("value", "removed"), "prio").alias("_f"))
    final = final.where(~F.col("_f.removed")).select("doc_id", "key", F.col("_f.value").alias("value"))

    # The names kept hold letters, digits and underscores only, so they need no escapes.
    member = F.concat(F.lit('"'), F.col("key"), F.lit('":'), F.col("value"))
    texts = final.groupBy("doc_id").agg(F.concat(
        F.lit("{"), F.array_join(F.collect_list(member), ","), F.lit("}")).alias("doc_json"))
    upd_max = ev.where(F.col("op") == "update").groupBy("doc_id").agg(F.max("src_seq").alias("_um"))
    out = bases.join(texts, "doc_id", "left").join(upd_max, "doc_id", "left")
    last_seq = (F.when(F.col("_um") > F.coalesce(F.col("base_seq"), F.lit(-1)), F.col("_um"))
                .when(F.col("from_export"), F.col("_before")).otherwise(F.col("base_seq")))
    return out.select("doc_id", F.coalesce("doc_json", F.lit("{}")).alias("doc_json"), last_seq.alias("last_src_seq"))


def conformed_documents(states: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``doc_id``, the conformed ``fields`` and ``last_src_seq`` of document states."""
    docs = states.withColumn("document", D.parse_json(F.col("doc_json")))
    return conform(docs, fields=fields).select("doc_id", *fields, "last_src_seq")


def current_documents(decoded: DataFrame, export: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Current documents after the feed is applied over the export."""
    return conformed_documents(apply_changes(decoded, export, fields), fields)


def merge_changes(decoded: DataFrame, table: str, fields: dict[str, str], export: DataFrame | None = None,
                  parts: int = TABLE_PARTS) -> None:
    """Merge events into the current-documents table at the path ``table``; with an
    ``export``, start the table from it.

    Documents are dealt over ``parts`` folders by their id, and only those with
    changed documents are read and rewritten.  Each folder also holds a row without
    an id, so that it is rewritten even when its last document has been deleted.
    Later calls take later events, with the same ``parts``.
    """
    spark = decoded.sparkSession
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    touched = list(range(parts))
    with Workspace(spark, "merge") as work:
        events = work.save(_events(decoded))
        if export is None:
            touched = [r[0] for r in events.select(part).distinct().collect()]
            export = read_states(spark, table).where(F.col("part").isin(touched))
        states = work.save(_applied(events, export, fields).withColumn("part", part))
        marks = spark.createDataFrame([(p,) for p in touched], "part int")
        (states.unionByName(marks, allowMissingColumns=True).repartition("part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table))


def read_states(spark: SparkSession, table: str) -> DataFrame:
    """The documents of a table written by :func:`merge_changes`."""
    schema = "doc_id string, doc_json string, last_src_seq long, part int"
    return spark.read.schema(schema).parquet(table).where(F.col("doc_id").isNotNull())
