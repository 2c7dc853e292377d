import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import rank_within


def test_ranks_equal_window_functions_across_slices(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["A", "B", None]) if i % 5 else "A",
             None if i % 11 == 0 else float(rnd.randint(0, 30))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = rank_within(df, ["g"], [("v", "desc_nulls_last"), ("id", "asc")], row_number="rn",
                      num_partitions=11)
    got = rank_within(got, ["g"], [("v", "desc_nulls_last")], rank="rk", dense_rank="dr",
                      num_partitions=6)
    got = rank_within(got, ["g"], [("v", "asc"), ("id", "asc")], running_sum=("id", "cs"),
                      num_partitions=5)
    w1 = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")
    w2 = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    w3 = Window.partitionBy("g").orderBy(F.col("v").asc(), "id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("*", F.row_number().over(w1).alias("rn"), F.rank().over(w2).alias("rk"),
                         F.dense_rank().over(w2).alias("dr"),
                         F.sum(F.col("id").cast("double")).over(w3).alias("cs"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_hot_group_is_spread_over_slices(spark):
    df = spark.range(0, 4000).select(F.lit("hot").alias("g"), (F.col("id") % 97).alias("v"))
    sliced = df.repartitionByRange(8, "g", "v")
    sizes = [r[1] for r in sliced.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1
    got = rank_within(df, ["g"], [("v", "asc")], dense_rank="dr", num_partitions=8)
    assert got.agg(F.max("dr")).first()[0] == 97


def test_group_size(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 3.0)], "g string, v double")
    got = rank_within(df, ["g"], [("v", "asc")], row_number="rn", group_size="n", num_partitions=3)
    assert sorted((r.g or "", r.rn, r.n) for r in got.collect()) == [
        ("", 1, 1), ("a", 1, 2), ("a", 2, 2), ("b", 1, 1)]


def test_default_slicing_with_merged_ranges(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice(["A", "B"]), float(rnd.randint(0, 50))) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        got = rank_within(df, ["g"], [("v", "desc"), ("id", "asc")], row_number="rn")
        got = rank_within(got, ["g"], [("v", "desc")], dense_rank="dr")
        rows_got = sorted(got.collect())
    finally:
        spark.conf.set(key, before)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "id")
    wd = Window.partitionBy("g").orderBy(F.col("v").desc())
    expected = df.select("*", F.row_number().over(w).alias("rn"), F.dense_rank().over(wd).alias("dr"))
    assert rows_got == sorted(expected.collect())
