from shelfwise.__main__ import main
from shelfwise.plans import reports
from shelfwise.plans.catalog import JOBS


def test_catalog_lists_each_job_once():
    assert len(JOBS) == len(set(JOBS.values())) == 68


def test_runner_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["store_sales_stats", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(reports.store_sales_stats(spark, sf001).collect())
