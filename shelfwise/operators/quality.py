"""Data-quality checks on the raw feeds and the enriched table.

All of them are one aggregation pass (or two, where identical lines must be counted once:
a map-side-combined de-duplication, then a small per-key aggregate). None of them pulls
rows to the Spark driver; the results are per-column, per-store or per-week summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.exprs import r2
from shelfwise.sources.schemas import CONTEXT_KEYS, LINE_COLUMNS, REQUIRED_COLUMNS


def _unpivot_counts(df: DataFrame, extra: dict[str, object] | None = None) -> DataFrame:
    """One row per column of ``df``: position, column_name, data_type, rows and nulls,
    from a single aggregation pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    one_row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    out = one_row.select(F.inline(F.array(*entries)))
    if extra:
        out = out.select(*[F.lit(v).alias(k) for k, v in extra.items()], "*")
    return out


def profile(df: DataFrame, table: str) -> DataFrame:
    """Schema, row count and null count per column of one table, in one pass.

    Columns: table, position (1-based), column_name, data_type (Spark's simple type
    name), rows (all rows, repeats included) and nulls (0 for an empty table).
    """
    return _unpivot_counts(df, {"table": table}).select(
        "table", F.col("position").cast("int"), "column_name", "data_type", "rows", "nulls")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile(df, name) for name, df in tables.items()])


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column (all, or ``cols``): column_name and the number of rows where it
    is null, from one pass."""
    source = df.select(*[f"`{c}`" for c in cols]) if cols else df
    return _unpivot_counts(source).select("column_name", "nulls")


def size_gate(df: DataFrame, rows_above: int = 100000, cols_above: int = 10) -> DataFrame:
    """Shape check of a table: both thresholds are strict. A failing verdict is a result,
    not an error."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("enriched_rows")).select(
        "enriched_rows",
        F.lit(n_cols).cast("int").alias("enriched_columns"),
        (F.col("enriched_rows") > rows_above).alias("rows_ok"),
        F.lit(n_cols > cols_above).alias("columns_ok"),
    ).withColumn("passed", F.col("rows_ok") & F.col("columns_ok"))


def catalog_summary(tables: dict[str, DataFrame], roles: dict[str, str]) -> DataFrame:
    """One row per dataset: name, rows (repeats included), columns and role."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"),
            F.lit(roles[name]).alias("role"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


MISSING_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("missing_column", T.StringType())])


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required columns absent from ``df`` (names compared without regard to case), sorted."""
    have = {c.lower() for c in df.columns}
    return sorted(c for c in required if c.lower() not in have)


def require_columns(df: DataFrame, required: list[str], table: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming every missing column."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def check_required(spark: SparkSession, tables: dict[str, DataFrame],
                   required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Check every table against its required columns.

    Raises ``ValueError`` naming all missing columns, sorted by table and column; when
    nothing is missing, returns the (empty) table of missing columns.
    """
    rows = sorted((name, c) for name, df in tables.items()
                  for c in missing_columns(df, required.get(name, [])))
    if rows:
        listed = "; ".join(f"{t}.{c}" for t, c in rows)
        raise ValueError(f"missing required columns: {listed}")
    return spark.createDataFrame([], MISSING_SCHEMA)


def repeated_lines(sales: DataFrame) -> DataFrame:
    """Per store: all lines, distinct lines (identical in every column, nulls equal) and
    the repeated copies between them."""
    per_line = sales.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("store").agg(
        F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
    ).withColumn("repeated_copies", F.col("lines") - F.col("distinct_lines")) \
        .orderBy("store")


def classify_lines(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct sales lines with a ``reason`` to quarantine them, or null when valid:
    ``null_sales`` when the sales value is missing, otherwise ``unknown_store`` when the
    store is not listed. Negative and zero sales are valid."""
    lines = sales.select(*LINE_COLUMNS).dropDuplicates()
    known = stores.select("store").where(F.col("store").isNotNull()).distinct() \
        .withColumn("_listed", F.lit(True))
    joined = lines.join(known, "store", "left")
    reason = F.when(F.col("weekly_sales").isNull(), "null_sales") \
        .when(F.col("_listed").isNull(), "unknown_store")
    return joined.select(*LINE_COLUMNS, reason.alias("reason"))


def _lines_per_key(sales: DataFrame) -> DataFrame:
    """Distinct lines counted per (store, week_date, is_holiday)."""
    return sales.select(*LINE_COLUMNS).dropDuplicates() \
        .groupBy(*CONTEXT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def context_match(sales: DataFrame, context: DataFrame) -> DataFrame:
    """Per store: distinct lines, those finding no weekly context on (store, week_date,
    is_holiday), and their share in percent (2 places)."""
    ctx_keys = context.select(*CONTEXT_KEYS).distinct().withColumn("_ctx", F.lit(True))
    joined = _lines_per_key(sales).join(ctx_keys, CONTEXT_KEYS, "left")
    per_store = joined.groupBy("store").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("_ctx").isNull(), F.col("n")).otherwise(0)).alias("unmatched_lines"),
    )
    return per_store.withColumn(
        "unmatched_percent", r2(F.col("unmatched_lines") / F.col("lines") * 100)
    ).orderBy("store")


def holiday_flag_mismatches(sales: DataFrame, context: DataFrame) -> DataFrame:
    """Store-weeks where distinct lines carry a holiday flag that differs from the weekly
    context's flag for that store and week; lines without a context row are not counted."""
    ctx = context.select("store", "week_date", F.col("is_holiday").alias("context_flag")) \
        .distinct()
    joined = _lines_per_key(sales).join(ctx, ["store", "week_date"]) \
        .where(F.col("is_holiday") != F.col("context_flag"))
    return joined.select(
        "store", "week_date", F.col("is_holiday").alias("sales_flag"), "context_flag",
        F.col("n").alias("lines"),
    ).orderBy("store", "week_date", "sales_flag")


def late_arrivals(sales: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Per sales week: distinct lines, those landing more than ``late_after_days`` after
    the start of the week's date (00:00 UTC), their share, and the largest delay in days."""
    day_us = 86400 * 1000000
    lines = sales.select(*LINE_COLUMNS).dropDuplicates()
    delay = (F.unix_micros("loaded_at") - F.unix_date("week_date").cast("long") * day_us) / day_us
    per_week = lines.withColumn("_delay", delay).groupBy("week_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_lines"),
        F.max("_delay").alias("_max"),
    )
    return per_week.select(
        "week_date", "lines", "late_lines",
        r2(F.col("late_lines") / F.col("lines") * 100).alias("late_percent"),
        r2("_max").alias("max_delay_days"),
    ).orderBy("week_date")
