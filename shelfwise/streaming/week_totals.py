"""Weekly sales totals per store, kept current by a Structured Streaming query.

Lines are read as a file stream. Lines identical in every column are one delivery and
count once, however far apart the copies land; a new line counts however late it is. To
tell the two apart, each micro-batch is compared with the lines stored so far that have the
same arrival months, and only the new ones are stored. So the stream keeps no state of its own
that grows with the feed, no watermark discards a line, and a micro-batch reads and rewrites
only the months and weeks that it touches.

A table of totals lives in one folder with three parts:

* ``lines``: the distinct lines, by arrival month and micro-batch;
* ``changes``: what each micro-batch added to the totals of a store and week, by week;
* ``totals``: the published table, one row per store and week, by week.

Every part of a micro-batch replaces what an earlier attempt at the same batch wrote, so a
batch that Spark replays after a crash leaves the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.exprs import money, money_sum_cents
from shelfwise.sources.schemas import DEPT_SALES, LINE_COLUMNS
from shelfwise.sources.tables import read_written


def week_totals(lines: DataFrame) -> DataFrame:
    """(store, week_date) totals over distinct lines.

    ``week_cents`` is the exact total in cents (null when every line's sales are null)
    and ``lines`` the number of distinct lines.
    """
    return lines.select(LINE_COLUMNS).dropDuplicates().groupBy("store", "week_date").agg(
        money_sum_cents("weekly_sales").cast("decimal(38,0)").alias("week_cents"),
        F.count(F.lit(1)).alias("lines"),
    )


_BATCH = T.StructField("batch_id", T.LongType())
_STORED = T.StructType([*(DEPT_SALES[c] for c in LINE_COLUMNS), T.StructField("arrival_month", T.DateType()), _BATCH])
_TOTALS = T.StructType([DEPT_SALES["store"], T.StructField("week_cents", T.DecimalType(38, 0)), T.StructField("lines", T.LongType()),
                        DEPT_SALES["week_date"]])


def _any_of(column: str, values: list) -> F.Column:
    """Whether a column has one of a few values, null among them or not."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _batch_writer(table_path: str):
    stored_lines, changes, totals = (f"{table_path}/{part}" for part in ("lines", "changes", "totals"))

    def replace(df: DataFrame, path: str, *parts: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select(*LINE_COLUMNS, F.trunc("loaded_at", "month").alias("arrival_month")).dropDuplicates()
        if batch_id:
            months = [r[0] for r in arrived.select("arrival_month").distinct().collect()]
            known = read_written(spark, stored_lines, _STORED).where(_any_of("arrival_month", months) & (F.col("batch_id") < batch_id))
            same = reduce(lambda a, b: a & b, [
                arrived[c].eqNullSafe(known[c]) for c in [*LINE_COLUMNS, "arrival_month"]])
            arrived = arrived.join(known, same, "left_anti")
        # Rebalancing writes few files for a small month and splits a large one.
        arrived = arrived.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", F.col("arrival_month"))
        replace(arrived, stored_lines, "arrival_month", "batch_id")
        new = read_written(spark, stored_lines, _STORED).where(F.col("batch_id") == batch_id)
        replace(week_totals(new).withColumn("batch_id", F.lit(batch_id)), changes, "week_date", "batch_id")
        # Only the weeks with a change are added up again and replaced.
        changed = read_written(spark, changes, T.StructType([*_TOTALS, _BATCH]))
        weeks = [r[0] for r in changed.where(F.col("batch_id") == batch_id).select("week_date").distinct().collect()]
        replace(changed.where(_any_of("week_date", weeks)).groupBy("store", "week_date").agg(
            F.sum("week_cents").alias("week_cents"), F.sum("lines").alias("lines")), totals, "week_date")

    return write


def start_week_totals(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``source`` (a folder, or a glob, of Parquet sales files).

    Progress lives in ``checkpoint``; restarting with the same checkpoint
    resumes after the last committed micro-batch. ``available_now`` processes what has
    landed and stops; otherwise the query runs every ``processing_time``.
    """
    reader = spark.readStream.schema(DEPT_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    writer = (lines.writeStream
              .foreachBatch(_batch_writer(table_path))
              .option("checkpointLocation", checkpoint))
    if available_now and processing_time is None:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_week_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The published totals: one row per store and week."""
    totals = read_written(spark, f"{table_path}/totals", _TOTALS)
    return totals.select("store", "week_date", money("week_cents").alias("week_sales"), "lines")
