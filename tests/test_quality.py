from datetime import date

import pytest

from shelfwise.operators import quality
from shelfwise.sources.schemas import DEPT_SALES, REQUIRED_COLUMNS, STORES, WEEKLY_CONTEXT
from tests.conftest import ts

FRI = date(2022, 3, 4)


def test_null_counts_of_an_empty_table_are_zero(spark):
    empty = spark.createDataFrame([], STORES)
    assert [tuple(r) for r in quality.null_counts(empty).collect()] == [
        ("store", 0), ("store_type", 0), ("store_size", 0)]


def test_size_gate_is_strict(spark):
    df = spark.range(100000).selectExpr(*[f"id AS c{i}" for i in range(10)])
    r = quality.size_gate(df).first()
    assert (r.rows_ok, r.columns_ok, r.passed) == (False, False, False)
    r = quality.size_gate(df.selectExpr("*", "1 AS extra").union(
        df.selectExpr("*", "1 AS extra").limit(1))).first()
    assert (r.enriched_rows, r.rows_ok, r.columns_ok, r.passed) == (100001, True, True, True)


def test_missing_columns_fail_the_job_and_are_named_in_order(spark):
    stores = spark.createDataFrame([(1, "A")], "STORE bigint, store_type string")
    with pytest.raises(ValueError, match="stores.store_size"):
        quality.check_required(spark, {"stores": stores}, REQUIRED_COLUMNS)
    sales = spark.createDataFrame([(1,)], "store bigint")
    with pytest.raises(ValueError, match="dept, is_holiday, week_date, weekly_sales"):
        quality.require_columns(sales, REQUIRED_COLUMNS["dept_sales"], "dept_sales")


def test_repeats_quarantine_and_context(spark):
    a = (1, 5, FRI, 10.0, False, ts(2022, 3, 5))
    sales = spark.createDataFrame(
        [a, a, (1, 5, FRI, 10.0, False, ts(2022, 3, 6)), (1, 6, FRI, None, True, ts(2022, 3, 5)),
         (9, 5, FRI, -3.0, False, ts(2022, 4, 1))], DEPT_SALES)
    stores = spark.createDataFrame([(1, "A", 100)], STORES)
    context = spark.createDataFrame([(1, FRI, False) + (1.0,) * 9] * 2, WEEKLY_CONTEXT)
    rep = quality.repeated_lines(sales).collect()
    assert [tuple(r) for r in rep] == [(1, 4, 3, 1), (9, 1, 1, 0)]
    reasons = sorted((r.store, r.reason or "") for r in quality.classify_lines(sales, stores).collect())
    assert reasons == [(1, ""), (1, ""), (1, "null_sales"), (9, "unknown_store")]
    match = {r.store: (r.lines, r.unmatched_lines, r.unmatched_percent)
             for r in quality.context_match(sales, context).collect()}
    assert match == {1: (3, 1, 33.33), 9: (1, 1, 100.0)}
    mism = quality.holiday_flag_mismatches(sales, context).collect()
    assert [(r.store, r.sales_flag, r.context_flag, r.lines) for r in mism] == [(1, True, False, 1)]
    late = quality.late_arrivals(sales).collect()
    assert [(r.lines, r.late_lines, r.max_delay_days) for r in late] == [(4, 1, 28.0)]


def test_required_columns_are_checked_against_the_files(spark, sf001, tmp_path):
    import shutil

    from shelfwise.plans import checks

    for name in ("weekly_context", "dept_sales", "unlabelled_weeks"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{sf001}/stores.parquet").drop("store_size") \
        .write.parquet(str(tmp_path / "stores.parquet"))
    assert checks.require_columns(spark, sf001).count() == 0
    with pytest.raises(ValueError, match="stores.store_size"):
        checks.require_columns(spark, str(tmp_path))
