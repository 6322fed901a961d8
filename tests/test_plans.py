"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from shelfkit.operators import checks as C
from shelfkit.operators.keys import first_rows
from shelfkit.plans import feed, first_load, quality, reports, validation
from tests.conftest import folder

READ_ONLY_JOBS = [
    (first_load, "book_table"), (first_load, "book_author_bridge"), (first_load, "surrogate_keys"),
    (validation, "check_primary_key"), (validation, "check_foreign_key"), (validation, "check_length"),
    (validation, "anti_join_key"), (validation, "anti_join_composite"), (validation, "key_lookup"),
    (feed, "decode_change_event"), (feed, "conform_schema"), (feed, "snapshot_then_changes"),
    (feed, "late_arrivals"), (feed, "hot_documents"), (feed, "source_deletes_pending"),
    (reports, "top_discounts"), (reports, "author_catalog"), (quality, "price_drift"),
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", READ_ONLY_JOBS, ids=[n for _, n in READ_ONLY_JOBS])
def test_no_pair_generating_joins_or_python(spark, data_root, module, name):
    plan = physical(getattr(module, name)(spark, folder(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_target_scan_reads_key_column_only(spark, data_root):
    plan = physical(validation.anti_join_key(spark, folder(data_root, "sf0.001")))
    assert "ReadSchema: struct<sku:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = physical(reports.top_discounts(spark, folder(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_hot_key_is_not_windowed(spark):
    # One made-up SKU holds a third of the rows.
    rows = [(i, "HOT" if i % 3 == 0 else f"K{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "src_seq long, sku string")
    winners = first_rows(df, "sku")
    verdicts = C.primary_key(df, ["sku"])
    for plan in (physical(winners), physical(verdicts)):
        assert "Window" not in plan
    assert winners.where("sku = 'HOT'").collect()[0]["src_seq"] == 0
    assert verdicts.where("status = 'accepted'").count() == 2001


@pytest.mark.parametrize("name", ["decode_change_event", "insert_only_filter", "conform_schema", "hot_documents"])
def test_message_texts_are_not_sorted(spark, data_root, name):
    assert "SortAggregate" not in physical(getattr(feed, name)(spark, folder(data_root, "sf0.001")))
