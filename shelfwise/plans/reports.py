"""Business reports over the enriched table, as jobs of ``(spark, data_dir)``.

Each job reads the raw tables from ``data_dir``, builds the enriched table lazily and
answers one question; Spark plans the whole chain as one query, so filters and column
pruning reach the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import business
from shelfwise.operators.enrich import enrich
from shelfwise.sources.tables import read_raw


def enriched(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The enriched weekly-sales table built from the raw tables in ``data_dir``, with the
    columns of the sales lines named in ``keep``."""
    raw = read_raw(spark, data_dir)
    return enrich(raw.dept_sales, raw.weekly_context, raw.stores, keep=keep)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_segments(enriched(spark, data_dir))


def store_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_week_totals(enriched(spark, data_dir))


def store_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_volatility(enriched(spark, data_dir))


def markdown_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.markdown_lift(enriched(spark, data_dir))


def economic_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.economic_conditions(enriched(spark, data_dir))


def promo_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.promo_dependency(enriched(spark, data_dir))


def leading_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.leading_departments(enriched(spark, data_dir))


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.holiday_lift(enriched(spark, data_dir))


def peak_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.peak_weeks(enriched(spark, data_dir))


def department_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.department_contribution(enriched(spark, data_dir))


def department_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.department_outliers(enriched(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.monthly_trend(enriched(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.sales_cube(enriched(spark, data_dir))


def yearly_store_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.yearly_store_rank(enriched(spark, data_dir))


def monthly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.monthly_revenue_share(enriched(spark, data_dir))


def store_holiday_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_holiday_cube(enriched(spark, data_dir))


def store_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_sales_stats(enriched(spark, data_dir))


def store_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_month_rank(enriched(spark, data_dir))


def type_holiday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.type_holiday_stats(enriched(spark, data_dir))


def department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.department_trend(read_raw(spark, data_dir).dept_sales)


def store_opening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.store_opening_profile(read_raw(spark, data_dir).dept_sales)
