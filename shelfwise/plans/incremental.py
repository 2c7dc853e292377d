"""Jobs that keep derived tables current as sales lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import dataset_zone, read_raw, table_path
from shelfwise.streaming import incremental, week_totals


def incremental_enrich_restart(spark: SparkSession, data_dir: str,
                               batch_days: int = 91, batches_per_run: int | None = None) -> DataFrame:
    """Bring the incrementally maintained enriched table up to date and return it.

    Arrival batches of ``batch_days`` days are enriched in runs of at most
    ``batches_per_run`` of them (all pending ones when None) until nothing is pending. Progress is kept in the storage zone, so a job
    stopped at any point resumes where the last recorded run ended.
    """
    raw = read_raw(spark, data_dir)
    width = batch_days * 86400
    # Batch numbers only mean something for one width, so each width keeps its own state.
    base = dataset_zone(spark, data_dir, "incremental", f"seconds={width}")
    table, progress = base + "/enriched", base + "/progress"
    while incremental.run_increment(spark, raw.dept_sales, raw.weekly_context, raw.stores,
                                    table, progress, width, batches_per_run):
        pass
    return incremental.read_increments(spark, table, progress)


def streaming_store_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales lines through the running store-week totals until every landed
    line is processed, then return the current totals table.

    The checkpoint and the totals table live in the storage zone, so a restart resumes
    after the last committed micro-batch.
    """
    base = dataset_zone(spark, data_dir, "streaming", "week_totals")
    source = table_path(data_dir, "dept_sales")
    # A file stream reads folders or globs; a bracket glob matches the one sales file.
    glob = source[:-1] + "[" + source[-1] + "]"
    query = week_totals.start_week_totals(spark, glob, base + "/table", base + "/checkpoint")
    query.awaitTermination()
    return week_totals.read_week_totals(spark, base + "/table")
