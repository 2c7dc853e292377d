"""Incremental enrichment: keep the enriched table current as sales lines land.

Lines are taken in arrival order, in arrival batches: batch ``k`` holds the lines whose
``loaded_at`` falls in ``[k * width, (k + 1) * width)`` seconds after the epoch. The
batches are fixed by the clock, not by what a run happened to see, so a batch re-run
after a stop covers exactly the same lines. Lines identical in every column share their
``loaded_at`` and therefore their batch, so counting them once inside the batch counts
them once overall.

Each run enriches the pending batches (in one Spark job), writes them into their own
``arrival_batch`` partitions of the table (replacing those partitions only), and then
records them in the progress log. A stop between the two steps leaves batches written
but not recorded; the next run rewrites them, and readers only see recorded batches.

A batch's window can still fill, or gain late files, after it was recorded. The log
therefore keeps how many lines each batch had; a batch whose count has changed since is
pending again, and its partition is replaced.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.enrich import enrich_rows
from shelfwise.sources.schemas import ENRICHED, ENRICHED_COLUMNS, LINE_COLUMNS
from shelfwise.sources.tables import read_written

WEEK_SECONDS = 7 * 86400
PROGRESS = "arrival_batch long, lines long, recorded long"


def arrival_batch(width_seconds: int) -> F.Column:
    return F.floor(F.unix_seconds("loaded_at") / width_seconds).cast("long")


def committed_batches(spark: SparkSession, progress_path: str) -> dict[int, int]:
    """The recorded batches, each with the number of lines it had when last recorded."""
    log = read_written(spark, progress_path, PROGRESS)
    return dict(log.groupBy("arrival_batch").agg(F.max_by("lines", "recorded")).collect())


def pending_batches(spark: SparkSession, sales: DataFrame, progress_path: str,
                    width_seconds: int = WEEK_SECONDS, before: datetime | None = None) -> dict[int, int]:
    """Arrival batches of ``sales`` that are not recorded with their present number of
    lines, oldest first, each with that number.

    Counting reads ``loaded_at`` alone. With ``before``, only batches that end by then are
    pending (for a live feed, to take a batch once it has closed). Only a count for every
    ``width_seconds`` of arrival time reaches the Spark driver.
    """
    done = committed_batches(spark, progress_path)
    counts = sales.groupBy(arrival_batch(width_seconds).alias("b")).count().where(F.col("b").isNotNull())
    if before is not None:
        counts = counts.where(F.col("b") < int(before.timestamp()) // width_seconds)
    return {b: n for b, n in sorted(counts.collect()) if done.get(b) != n}


def run_increment(spark: SparkSession, sales: DataFrame, context: DataFrame, stores: DataFrame,
                  table_path: str, progress_path: str, width_seconds: int = WEEK_SECONDS,
                  max_batches: int | None = None, before: datetime | None = None) -> list[int]:
    """Enrich and append the oldest pending arrival batches (at most ``max_batches``);
    returns the batches recorded by this run.

    The batch number travels with each line through the enrichment: copies of a line
    share it, so de-duplicating the tagged rows still counts each line once.
    """
    counts = pending_batches(spark, sales, progress_path, width_seconds, before)
    todo = list(counts)[:max_batches]
    if not todo:
        return []
    lo, hi = todo[0], todo[-1]
    lines = sales.where(
        (F.col("loaded_at") >= F.timestamp_seconds(F.lit(lo * width_seconds)))
        & (F.col("loaded_at") < F.timestamp_seconds(F.lit((hi + 1) * width_seconds)))
    ).withColumn("arrival_batch", arrival_batch(width_seconds)) \
        .where(F.col("arrival_batch").isin(todo))
    tagged = enrich_rows(lines.select(*LINE_COLUMNS, "arrival_batch"), context, stores,
                         dedupe=True).select(*ENRICHED_COLUMNS, "arrival_batch")
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_batch").parquet(table_path))
    now = time.time_ns()
    spark.createDataFrame([(b, counts[b], now) for b in todo], PROGRESS) \
        .write.mode("append").parquet(progress_path)
    return todo


def read_increments(spark: SparkSession, table_path: str, progress_path: str) -> DataFrame:
    """The enriched table as of the recorded batches."""
    done = read_written(spark, progress_path, PROGRESS).select("arrival_batch").distinct()
    table = read_written(spark, table_path, T.StructType([*ENRICHED, T.StructField("arrival_batch", T.LongType())]))
    return table.join(done, "arrival_batch", "left_semi").select(*ENRICHED_COLUMNS)
