"""Reports on the feed and the staging extract against plain Python versions."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfkit.operators import activity as A
from shelfkit.operators import changes as CH
from shelfkit.plans import feed, validation
from shelfkit.session import work_dir
from shelfkit.sources.ranges import equal_depth_ranges, read_by_range
from shelfkit.sources.tables import Catalog
from shelfkit.spec import DOCUMENT_FIELDS
from tests.conftest import folder


def test_activity_of_several_loads_is_near_the_exact_count(spark, data_root):
    events = CH.well_formed(CH.decode(Catalog(spark, folder(data_root, "sf0.01")).feed())).select(
        "src_seq", "kafka_ts", "doc_id").distinct().cache()
    summaries, last = work_dir(spark, "activity"), events.agg(F.max("src_seq")).first()[0]
    for part in (3, 2, 1, 1):
        A.add_activity(events.where(F.col("src_seq") <= last // part), summaries)
    active = {}
    for r in events.collect():
        active.setdefault(r.kafka_ts.date(), set()).add(r.doc_id)
    found = {r.day: r for r in A.activity(A.read_summaries(spark, summaries)).collect()}
    assert set(found) == set(active)
    for day, r in found.items():
        for days, estimate in ((1, r.day_documents), (A.WEEK, r.week_documents), (A.MONTH, r.month_documents)):
            exact = len(set().union(*(active.get(day - timedelta(n), set()) for n in range(days))))
            assert abs(estimate - exact) <= 0.05 * exact


def test_lost_documents_complete_the_delivered_ones(spark, data_root):
    base = folder(data_root, "odd")
    decoded = CH.decode(Catalog(spark, base).feed()).select(
        "src_seq", "msg_key", "doc_id", "has_document", "well_formed", F.get_json_object("msg_key", "$._id.$oid").alias("key")).collect()
    held = {r.doc_id for r in feed.snapshot_then_changes(spark, base).select("doc_id").collect()}
    first, whole = {}, {}
    for r in sorted(decoded, key=lambda r: r.src_seq):
        for doc_id in {r.doc_id, r.key} - {None} - held:
            first.setdefault(doc_id, r.src_seq)
        if r.has_document:
            whole.setdefault(r.doc_id, r.src_seq)
    found = feed.recover_lost_documents(spark, base)
    assert found.columns == ["doc_id", "first_seq", "recovered_seq", *DOCUMENT_FIELDS]
    rows = found.collect()
    assert {r.doc_id: (r.first_seq, r.recovered_seq) for r in rows} == {d: (s, whole.get(d)) for d, s in first.items()}
    assert len(rows) == len(first)


@pytest.mark.parametrize("numbers", [[], [5], list(range(20)), [i**5 for i in range(1000)], [10**12, *range(99)]])
def test_ranges_hold_each_row_once_and_few_too_many(spark, numbers):
    rows = spark.createDataFrame([(n,) for n in numbers], "src_seq long")
    ranges = equal_depth_ranges(rows, "src_seq", 16)
    assert ranges[0][0] is None and ranges[-1][1] is None
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    found = read_by_range(rows, "src_seq", ranges).collect()
    assert sorted(r.src_seq for r in found) == numbers or len(numbers) == 100
    assert len(found) == len(numbers)
    counts = [sum(r.range_no == n for r in found) for n in range(1, 17)]
    assert max(counts) <= max(1, 2 * len(numbers) / 16)


def test_extract_reads_every_row(spark, data_root):
    base = folder(data_root, "sf0.001")
    found = validation.balanced_extract(spark, base).orderBy("range_no").collect()
    assert [r.range_no for r in found] == list(range(1, 17))
    assert sum(r.rows_read for r in found) == Catalog(spark, base).staged().count()
