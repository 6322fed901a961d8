"""Readers of exported documents round-trip the export table."""

import uuid

from pyspark.sql import functions as F

from shelfkit.session import checkpoint_dir
from shelfkit.sources.tables import Catalog, read_export_jsonl
from tests.conftest import folder


def test_export_jsonl_round_trip(spark, data_root):
    export = Catalog(spark, folder(data_root, "odd")).export()
    path = f"{checkpoint_dir(spark)}/export-{uuid.uuid4().hex}"
    export.select(F.col("doc_json").alias("value")).write.text(path)
    back = read_export_jsonl(spark, path)
    assert sorted(tuple(r) for r in back.select("doc_id", "doc_json").collect()) == \
        sorted(tuple(r) for r in export.select("doc_id", "doc_json").collect())
    assert back.where(F.col("exported_at").isNull()).count() == 0
