"""Data-quality jobs over the raw tables and the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import quality
from shelfwise.plans.reports import enriched
from shelfwise.sources.schemas import DEPT_SALES, LINE_COLUMNS, RAW_SCHEMAS, ROLES
from shelfwise.sources.tables import dataset_zone, read_raw, read_written, table_path, write_parquet


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema, row count and per-column null count of the four raw tables."""
    return quality.profile_tables(read_raw(spark, data_dir).as_dict())


def enriched_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every enriched column, confirming the fill."""
    return quality.null_counts(enriched(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dataset of the workload, raw and enriched, with size and role."""
    tables = read_raw(spark, data_dir).as_dict()
    tables["enriched"] = enriched(spark, data_dir)
    return quality.catalog_summary(tables, ROLES)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail when a raw table lacks a required column; otherwise no rows.

    The tables are read with the schemas their files carry: a read with the declared
    schema would turn a missing column into a column of nulls and hide it.
    """
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in RAW_SCHEMAS}
    return quality.check_required(spark, tables)


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_lines(read_raw(spark, data_dir).dept_sales)


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split distinct sales lines into valid ones and a quarantine.

    Both go to one table in the storage zone, partitioned by disposition
    (``valid``/``quarantined``), written in a single pass; the quarantined partition is
    read back and returned with its reason.
    """
    raw = read_raw(spark, data_dir)
    classified = quality.classify_lines(raw.dept_sales, raw.stores).withColumn(
        "disposition", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    path = dataset_zone(spark, data_dir, "checked_sales_lines")
    write_parquet(classified, path, partition_by=["disposition"])
    written = read_written(spark, path, T.StructType(
        [DEPT_SALES[c] for c in LINE_COLUMNS] + [T.StructField(c, T.StringType()) for c in ("reason", "disposition")]))
    return written.where(F.col("disposition") == "quarantined").select(*LINE_COLUMNS, "reason")


def context_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return quality.context_match(raw.dept_sales, raw.weekly_context)


def holiday_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return quality.holiday_flag_mismatches(raw.dept_sales, raw.weekly_context)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_raw(spark, data_dir).dept_sales)
