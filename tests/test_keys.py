"""Gapless numbering and key operators agree with their simple definitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfkit.operators import keys
from shelfkit.operators.keys import anti_join, dense_number, first_rows, number_rows


def test_numbering_in_ranges_equals_global_ranking(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("seq"))
    ranged = dense_number(df, "seq", "n", offset=10, partitions=7)
    global_rank = df.withColumn("n", F.row_number().over(Window.orderBy("seq")) + 10)
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, global_rank.collect()))


def test_row_numbers_cover_repeated_rows(spark):
    rows = [(i % 7, "x") for i in range(300)] + [(3, "hot")] * 400
    df = spark.createDataFrame(rows, "k long, v string")
    out = number_rows(df, ["k"], "n", partitions=6).collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(rows) + 1))
    by_n = sorted(out, key=lambda r: r["n"])
    assert [r["k"] for r in by_n] == sorted(r[0] for r in rows)


def test_groups_are_numbered_from_one(spark):
    rows = [("hot", i) for i in range(500)] + [(g, i) for g in "abc" for i in range(3)]
    out = number_rows(spark.createDataFrame(rows, "g string, k long"), ["k"], "n", partitions=5, group_col="g")
    assert all(r["n"] == r["k"] + 1 for r in out.collect())
    assert out.count() == len(rows)


def test_first_rows_and_null_safe_anti_join(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b"), (5, None)],
                               "src_seq long, sku string")
    assert sorted(r[0] for r in first_rows(df, "sku").collect()) == [1, 4]
    existing = spark.createDataFrame([("a",), (None,)], "sku string")
    kept = anti_join(df, existing, [("sku", "sku")])
    assert sorted(r[0] for r in kept.collect()) == [4]


def test_a_join_with_many_chosen_keys_is_the_same_join(spark, monkeypatch):
    rows = spark.range(20_000).select((F.col("id") % 15_000 - 50).alias("k"), "id").unionByName(
        spark.createDataFrame([(None, -1)], "k long, id long"))
    chosen = spark.range(0, 3000, 3).select(F.col("id").alias("k"), F.col("id").cast("string").alias("name"))
    expected = sorted(map(tuple, keys.join_chosen(rows, chosen, "k").collect()))
    assert len(expected) == sum((i % 15_000 - 50) in range(0, 3000, 3) for i in range(20_000))
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 10)
    assert sorted(map(tuple, keys.join_chosen(rows, chosen, "k").collect())) == expected
    assert len(expected) <= keys.possible_matches(rows, chosen, "k").count() < 1.1 * len(expected)
