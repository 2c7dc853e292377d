from datetime import date

from pyspark.sql import functions as F

from shelfwise.operators import enrich as enriching
from shelfwise.operators.enrich import enrich
from shelfwise.sources.schemas import DEPT_SALES, STORES, WEEKLY_CONTEXT
from tests.conftest import ts

FRI = date(2022, 3, 4)


def tables(spark, sales, context, stores):
    return (spark.createDataFrame(sales, DEPT_SALES), spark.createDataFrame(context, WEEKLY_CONTEXT),
            spark.createDataFrame(stores, STORES))


def ctx(store, flag, md=(None,) * 5, cpi=None):
    return (store, FRI, flag, 60.0, 3.1, *md, cpi, 6.5)


def test_lines_keep_their_count_and_copies_count_once(spark):
    line = (1, 5, FRI, 10.0, False, ts(2022, 3, 5))
    sales, context, stores = tables(
        spark,
        [line, line, (1, 6, FRI, 20.0, False, ts(2022, 3, 5)), (2, 5, FRI, None, False, ts(2022, 3, 6))],
        [ctx(1, False, (10.0, None, 2.5, None, None), 200.0)] * 2,
        [(1, "A", 150000)],
    )
    e = enrich(sales, context, stores)
    assert e.count() == 3
    row = e.where("store = 1 AND dept = 5").first()
    assert row.markdown_total == 12.5 and row.markdown2 == 0.0 and row.cpi == 200.0
    unknown = e.where("store = 2").first()
    assert unknown.store_type is None and unknown.store_size is None
    assert unknown.weekly_sales is None and unknown.temperature == 0.0


def test_flag_mismatch_finds_no_context(spark):
    sales, context, stores = tables(
        spark, [(1, 5, FRI, 10.0, True, ts(2022, 3, 5))], [ctx(1, False, (5.0,) * 5, 190.0)],
        [(1, "B", 90000)])
    row = enrich(sales, context, stores).first()
    assert row.temperature == 0.0 and row.cpi == 0.0 and row.markdown_total == 0.0
    assert row.store_type == "B"


def test_keeping_nulls_is_an_option(spark):
    sales, context, stores = tables(spark, [(1, 5, FRI, 10.0, False, ts(2022, 3, 5))], [],
                                    [(1, "B", 90000)])
    row = enrich(sales, context, stores, fill=None).first()
    assert row.temperature is None and row.markdown_total == 0.0


def test_a_store_with_a_third_of_the_lines_does_not_make_a_hot_partition(spark):
    from datetime import timedelta

    from pyspark.sql import functions as F

    # Store 1 sends a third of all lines, spread over its weeks like any store.
    weeks = [FRI + timedelta(weeks=w) for w in range(40)]
    rows = [(1 if i % 3 == 0 else 2 + i % 50, i % 7, weeks[i % 40], float(i), False,
             ts(2022, 3, 5)) for i in range(30000)]
    sales, context, stores = tables(spark, rows, [], [(1, "A", 100)])
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    # Keep every shuffle partition so the test sees the hash layout itself.
    spark.conf.set(key, "false")
    try:
        e = enrich(sales, context, stores)
        sizes = [r["count"] for r in e.groupBy(F.spark_partition_id()).count().collect()]
        hot = e.where("store = 1").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) == len(set(rows))
    assert max(sizes) < 0.34 * sum(sizes)
    assert hot > 1


def test_a_key_with_a_tenth_of_the_lines_burdens_no_task(spark):
    from pyspark.sql import functions as F

    rows = spark.range(40000).select(
        F.when(F.col("id") % 10 == 0, 1).otherwise(F.col("id") % 997 + 2).alias("store"), F.col("id").cast("int").alias("dept"),
        F.lit(FRI).alias("week_date"), F.lit(1.0).alias("weekly_sales"), F.lit(False).alias("is_holiday"), F.lit(ts(2022, 3, 5)).alias("loaded_at"))
    _, context, stores = tables(spark, [], [], [(1, "A", 100)])
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        e = enrich(rows, context, stores)
        sizes = sorted(r["count"] for r in e.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) == 40000 and sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_enrichment_names_missing_input_columns(spark):
    import pytest

    sales = spark.createDataFrame([(1, FRI)], "store bigint, week_date date")
    context = spark.createDataFrame([], WEEKLY_CONTEXT)
    stores = spark.createDataFrame([], STORES)
    with pytest.raises(ValueError, match="dept, is_holiday, loaded_at, weekly_sales"):
        enrich(sales, context, stores)


def test_large_tables_get_tasks_by_their_lines(spark, monkeypatch):
    sales, context, stores = tables(
        spark, [(s, d, FRI, 1.0 * d, False, ts(2022, 3, 5)) for s in range(1, 41) for d in range(100)] * 2,
        [ctx(s, False, cpi=100.0 + s) for s in range(1, 41)], [(s, "A", 5) for s in range(1, 41)])
    whole = enrich(sales, context, stores)
    monkeypatch.setattr(enriching, "LINES_PER_TASK", 100)
    spread = enrich(sales, context, stores)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 200
    assert spread.exceptAll(whole).count() == whole.exceptAll(spread).count() == 0
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 and "ShuffledHashJoin [store" in plan
