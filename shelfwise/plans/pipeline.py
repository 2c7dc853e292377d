"""The batch pipeline: land the raw tables, write the enriched table, verify it, and
answer the business questions from one materialised copy."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import business, quality
from shelfwise.operators.enrich import enrich
from shelfwise.plans.reports import enriched
from shelfwise.sources.schemas import ENRICHED_COLUMNS, LINE_COLUMNS, RAW_SCHEMAS
from shelfwise.sources.tables import dataset_zone, land_tables, read_csv, read_raw, read_written, write_parquet


def land_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four raw tables in the storage zone and report what landed."""
    return land_tables(spark, data_dir, dataset_zone(spark, data_dir, "raw"))


ENRICHED_LOG = "version bigint, path string"


def published_path(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the enriched table that was published last, None if there is none."""
    log = read_written(spark, dataset_zone(spark, data_dir, "enriched_versions"), ENRICHED_LOG)
    return log.agg(F.max_by("path", "version")).first()[0]


def publish_enriched(spark: SparkSession, data_dir: str, e: DataFrame, lines: DataFrame) -> DataFrame:
    """Write an enriched table beside the published one, check it, and only then make it the
    published one. If a check fails, readers keep the table they had.

    The rows and the nulls in filled columns are counted while the table is written. The row
    count must equal that of the distinct sales ``lines``. Readers find the latest table
    through a list of versions to which each publication adds a row.
    """
    written, filled = Observation(), ENRICHED_COLUMNS[5:14]
    version = time.time_ns()
    path = dataset_zone(spark, data_dir, "enriched", str(version))
    write_parquet(e.observe(written, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in filled]), path)
    counts = written.get
    nulls = {c: counts[c] for c in filled if counts[c]}
    if nulls:
        raise ValueError(f"context columns still hold nulls: {nulls}")
    expected = lines.select(*LINE_COLUMNS).distinct().count()
    if counts["rows"] != expected:
        raise ValueError(f"enriched table has {counts['rows']} rows for {expected} distinct sales lines")
    spark.createDataFrame([(version, path)], ENRICHED_LOG).write.mode("append").parquet(
        dataset_zone(spark, data_dir, "enriched_versions"))
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def enrich_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched table and return it as read back from storage."""
    return publish_enriched(spark, data_dir, enriched(spark, data_dir), read_raw(spark, data_dir).dept_sales)


def _parsed_csv(spark: SparkSession, source: str, dest: str, schema: StructType) -> DataFrame:
    write_parquet(read_csv(spark, source, schema), dest)
    return spark.read.schema(schema).parquet(dest)


def enrich_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Publish the enriched table built from CSV deliveries, a folder of files for each raw
    table in ``csv_dir``, and return it as read back.

    The deliveries are parsed once, into Parquet, as the enrichment and its checks read the
    lines several times."""
    work = dataset_zone(spark, csv_dir, "work", uuid.uuid4().hex)
    sales, context, stores = (_parsed_csv(spark, f"{csv_dir.rstrip('/')}/{name}", f"{work}/{name}", RAW_SCHEMAS[name])
                              for name in ("dept_sales", "weekly_context", "stores"))
    return publish_enriched(spark, csv_dir, enrich(sales, context, stores), sales)


def _published_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table as last published, published first if there is none."""
    path = published_path(spark, data_dir)
    return spark.read.parquet(path) if path else enrich_weekly_sales(spark, data_dir)


def verify_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the written enriched table back and apply the size gate (strictly more than
    100,000 rows and 10 columns)."""
    return quality.size_gate(_published_enriched(spark, data_dir))


QUESTIONS = {
    "store_segments": business.store_segments,
    "store_volatility": business.store_volatility,
    "markdown_lift": business.markdown_lift,
    "economic_conditions": business.economic_conditions,
    "promo_dependency": business.promo_dependency,
    "leading_departments": business.leading_departments,
    "holiday_lift": business.holiday_lift,
    "peak_weeks": business.peak_weeks,
    "department_contribution": business.department_contribution,
    "department_outliers": business.department_outliers,
    "monthly_trend": business.monthly_trend,
    "sales_cube": business.sales_cube,
}


def run_business_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the enriched table once (as Parquet in a fresh folder of the storage
    zone, which also survives the loss of executors), answer the twelve business
    questions from it and write each answer; returns one row per question with its row
    count and location."""
    work = dataset_zone(spark, data_dir, "work", uuid.uuid4().hex, "enriched")
    write_parquet(enriched(spark, data_dir), work)
    e = spark.read.parquet(work)
    rows = []
    for name, question in QUESTIONS.items():
        path = dataset_zone(spark, data_dir, "answers", name)
        write_parquet(question(e), path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "question string, rows bigint, path string")
