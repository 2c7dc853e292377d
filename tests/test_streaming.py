"""Stopping and restarting the incremental jobs must neither lose nor repeat lines."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfwise.operators.enrich import enrich
from shelfwise.plans import checks
from shelfwise.plans import incremental as plans
from shelfwise.sources.schemas import DEPT_SALES, RAW_SCHEMAS, STORES, WEEKLY_CONTEXT
from shelfwise.streaming import incremental, week_totals
from tests.conftest import ts

FRI = date(2022, 3, 4)


def sample_lines(spark):
    rows = []
    for i in range(60):
        week = FRI + timedelta(weeks=i % 6)
        loaded = ts(2022, 3, 5) + timedelta(days=3 * i)
        rows.append((1 + i % 3, 1 + i % 4, week, None if i % 17 == 0 else 10.0 + i, i % 9 == 0, loaded))
    rows += rows[5:8]
    return spark.createDataFrame(rows, DEPT_SALES)


def test_incremental_enrichment_resumes_without_loss_or_repeats(spark, tmp_path):
    sales = sample_lines(spark)
    context = spark.createDataFrame([(1, FRI, False) + (2.0,) * 9], WEEKLY_CONTEXT)
    stores = spark.createDataFrame([(1, "A", 100), (2, "B", 200)], STORES)
    table, progress = str(tmp_path / "t"), str(tmp_path / "p")
    width = 20 * 86400
    done = incremental.run_increment(spark, sales, context, stores, table, progress, width, 2)
    assert len(done) == 2
    # A stop after writing the next batch but before recording it: its partition holds
    # rows (here every enriched row, twice) that readers must ignore and a rerun replace.
    nxt = next(iter(incremental.pending_batches(spark, sales, progress, width)))
    junk = enrich(sales, context, stores).withColumn("arrival_batch", F.lit(nxt).cast("long"))
    (junk.union(junk).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_batch").parquet(table))
    assert incremental.read_increments(spark, table, progress).count() < junk.count()
    runs = 0
    while incremental.run_increment(spark, sales, context, stores, table, progress, width, 1):
        runs += 1
    assert runs >= 3
    got = sorted(incremental.read_increments(spark, table, progress).collect(), key=str)
    assert got == sorted(enrich(sales, context, stores).collect(), key=str)


def _land(spark, lines, folder, pieces):
    """Write the lines as arrival files in loaded_at order, one folder write per piece."""
    cuts = lines.select(F.percentile_approx(
        F.unix_seconds("loaded_at"), [i / pieces for i in range(1, pieces)], 10000)).first()[0]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_seconds("loaded_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_seconds("loaded_at") <= hi)
        lines.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_stream_totals_survive_restarts_and_match_batch(spark, tmp_path):
    lines = sample_lines(spark)
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    _land(spark, lines, src, 4)
    assert len([f for f in (tmp_path / "src").iterdir() if f.name.endswith(".parquet")]) == 4
    q = week_totals.start_week_totals(spark, src, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert len({r.batch_id for r in spark.read.parquet(f"{table}/changes").select("batch_id").collect()}) >= 3
    # A copy of an early line lands later, in a file of its own: counted once. A new line
    # with an arrival time long past lands with it: counted as well.
    late = spark.createDataFrame([(9, 1, FRI, 5.0, False, ts(2020, 1, 1))], DEPT_SALES)
    lines.limit(1).union(late).write.mode("append").parquet(src)
    lines = lines.union(late)
    q = week_totals.start_week_totals(spark, src, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(week_totals.read_week_totals(spark, table).collect(), key=str)
    expected = week_totals.week_totals(lines).select(
        "store", "week_date", (F.col("week_cents").cast("double") / 100).alias("week_sales"), "lines")
    assert got == sorted(expected.collect(), key=str)


def test_a_live_feed_waits_for_batches_to_close(spark, tmp_path):
    sales = sample_lines(spark)
    width = 20 * 86400
    progress = str(tmp_path / "p")
    cutoff = ts(2022, 5, 1)
    pending = incremental.pending_batches(spark, sales, progress, width, before=cutoff)
    assert pending and all((b + 1) * width <= cutoff.timestamp() for b in pending)
    everything = incremental.pending_batches(spark, sales, progress, width)
    assert set(pending) < set(everything)


def test_lines_that_land_in_a_recorded_window_are_added(spark, tmp_path):
    sales = sample_lines(spark)
    context = spark.createDataFrame([(1, FRI, False) + (2.0,) * 9], WEEKLY_CONTEXT)
    stores = spark.createDataFrame([(1, "A", 100), (2, "B", 200)], STORES)
    feed, table, progress = (str(tmp_path / x) for x in ("feed", "t", "p"))
    for part in range(3):  # every part has lines of every window
        sales.where(F.pmod(F.xxhash64("loaded_at"), F.lit(3)) == part).write.mode("append").parquet(feed)
        landed = spark.read.schema(DEPT_SALES).parquet(feed)
        assert incremental.run_increment(spark, landed, context, stores, table, progress, 91 * 86400)
        assert not incremental.run_increment(spark, landed, context, stores, table, progress, 91 * 86400)
        got = sorted(incremental.read_increments(spark, table, progress).collect(), key=str)
        assert got == sorted(enrich(landed, context, stores).collect(), key=str)


def test_jobs_on_a_feed_without_lines_return_no_rows(spark, tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    # The stream reads files, and one empty file has landed.
    for job in (plans.incremental_enrich_restart, plans.streaming_store_week_totals, checks.quarantine_invalid_sales):
        assert job(spark, str(tmp_path)).collect() == []
