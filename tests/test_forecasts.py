"""Forecast jobs on small series made up for the tests, each with one case for every rule."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.models import forest
from shelfwise.models.persistence import fingerprint
from shelfwise.plans import ml, pipeline
from shelfwise.sources.schemas import DEPT_SALES, RAW_SCHEMAS, STORES, UNLABELLED_WEEKS, WEEKLY_CONTEXT
from shelfwise.sources.tables import read_csv, read_raw, write_csv

FRIDAY = date(2023, 10, 27)


def week(n: int) -> date:
    """The Friday ``n`` weeks before the latest one."""
    return FRIDAY - timedelta(weeks=n)


def save(spark, folder, sales=(), unlabelled=(), context=(), stores=((1, "A", 1000), (2, "B", None))):
    for name, rows, schema in (("dept_sales", sales, DEPT_SALES), ("unlabelled_weeks", unlabelled, UNLABELLED_WEEKS),
                               ("weekly_context", context, WEEKLY_CONTEXT), ("stores", stores, STORES)):
        spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def line(store, dept, weeks_ago, sales, holiday=False, minute=0):
    return store, dept, week(weeks_ago), sales, holiday, datetime(2023, 11, 1, 12, minute)


def test_sales_lines_are_added_up_once(spark, tmp_path, monkeypatch):
    plans, write = [], ml.write_parquet

    def watched(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path)

    monkeypatch.setattr(ml, "write_parquet", watched)
    weeks = ml._department_weeks(spark, save(spark, tmp_path, [line(1, 1, 0, 2.0), line(1, 1, 0, 3.0), line(2, 1, 1, 4.0)]))
    assert sorted((r.store, r.weekly_sales) for r in weeks.collect()) == [(1, 5.0), (2, 4.0)]
    scans = [x for plan in plans for x in plan.split("\n") if "Scan parquet" in x and "loaded_at" in x]
    assert len(scans) == 1


def test_backtest_reports_the_errors_of_both_forecasts(spark, tmp_path):
    # Department 1 sells 100 in every week, department 2 grows from 200 to 300 after a year.
    sales = [line(1, d, n, 100.0 if d == 1 else 200.0 if n >= 52 else 300.0) for d in (1, 2) for n in range(104)]
    row = ml.backtest_sales_forecast(spark, save(spark, tmp_path / "a", sales)).first()
    assert (row.first_test_week, row.train_rows, row.test_rows) == (week(38), 130, 78)
    assert (row.naive_mae, row.naive_rmse) == (50.0, round(math.sqrt(5000), 4)) and 0 <= row.mae <= row.rmse
    assert row.naive_r2 == round(1 - 39 * 100**2 / (78 * 100**2), 4)
    none = ml.backtest_sales_forecast(spark, save(spark, tmp_path / "b")).first()
    assert tuple(none) == (None, 0, 0, *[None] * 6)


def test_outlook_compares_the_same_departments(spark, tmp_path):
    sales = [line(s, d, n, 100.0 * d) for s in (1, 2) for d in (1, 2, 3) for n in range(60)]
    coming = [(s, d, week(-1), False) for s, d in ((1, 1), (1, 2), (2, 9), (5, 1))]
    got = {r.store: r for r in ml.sales_outlook(spark, save(spark, tmp_path, sales, coming)).collect()}
    assert {s: (r.departments, r.last_year_sales) for s, r in got.items()} == {1: (2, 300.0), 2: (1, None), 5: (1, None)}
    assert all(r.forecast_sales >= 0 for r in got.values()) and got[2].change_percent is None
    assert got[1].change_percent == pytest.approx((got[1].forecast_sales - 300) / 3, abs=0.006)


@pytest.fixture(scope="module")
def history():
    return [line(s, d, n, 10.0 * d + s + n % 7, minute=m) for s in (1, 2) for d in range(1, 6) for n in range(60) for m in (0, 1)]


def test_changed_data_gets_a_new_forest(spark, tmp_path, history, monkeypatch):
    fits, fit = [], forest.fit_sales_forest
    monkeypatch.setattr(forest, "fit_sales_forest", lambda train: fits.append(1) or fit(train))
    data = save(spark, tmp_path, history)
    ml.predict_sales(spark, data)
    save(spark, tmp_path, history[::-1])
    assert ml.predict_sales(spark, data).toPandas().prediction.max() < 100 and len(fits) == 1
    save(spark, tmp_path, [(s, d, w, 1000 * x, h, t) for s, d, w, x, h, t in history])
    assert ml.predict_sales(spark, data).toPandas().prediction.min() > 1000 and len(fits) == 2


def test_fingerprints_tell_contents_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    assert fingerprint(rows) == fingerprint(rows.repartition(3))
    others = [rows.distinct(), rows.where("x = 1"), rows.withColumnRenamed("y", "z"), rows.union(rows), rows.limit(0)]
    assert len({fingerprint(t) for t in [rows, *others]}) == 6


def test_lines_apart_in_arrival_only_have_draws_of_their_own(spark, tmp_path):
    lines = [(1, 1, FRIDAY, 5.0, False, datetime(2023, 11, 1) + timedelta(minutes=i)) for i in range(2000)]
    got = ml.split_train_test(spark, save(spark, tmp_path, lines)).groupBy("split").count().collect()
    assert 300 < {r.split: r["count"] for r in got}["test"] < 500


def test_the_forest_trains_on_the_reported_vectors(spark, tmp_path, history):
    # Store 2 has no size, store 3 no row among the stores.
    data = save(spark, tmp_path, [*history, *[line(3, 1, n, 5.0) for n in range(9)]])
    vectors = ml.forest_feature_vectors(spark, data)
    model, train, test = ml._trained(spark, data)
    own = forest.feature_vectors(model, train.union(test))
    assert vectors.exceptAll(own).count() == own.exceptAll(vectors).count() == 0 and own.count() == len(history) + 9
    assert {tuple(r.features[16:]) for r in own.where("store = 3").collect()} == {(0.0, 0.0)}
    assert {r.features[2] for r in own.collect()} == {1000.0}


def test_no_task_trains_on_too_many_rows(spark, tmp_path, history, monkeypatch):
    rows = ml._split_rows(spark, save(spark, tmp_path, history)).coalesce(1).persist()
    preparation = forest.fit_preparation(rows)
    whole = forest.training_vectors(preparation, rows)
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 50)
    spread = forest.training_vectors(preparation, rows)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(history) == 1200 and max(sizes) <= 51
    assert sorted(map(str, spread.collect())) == sorted(map(str, whole.collect()))
    rows.unpersist()


def test_training_rows_are_dealt_out_unsorted(spark, tmp_path, monkeypatch):
    rows = ml._split_rows(spark, save(spark, tmp_path, [line(1, d, n, 1.0) for d in range(1, 9) for n in range(50)]))
    rows = rows.withColumn("weekly_sales", F.monotonically_increasing_id().cast("double")).coalesce(1).persist()
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 50)
    spread = forest.training_vectors(forest.fit_preparation(rows), rows).select("weekly_sales", F.spark_partition_id().alias("task"))
    tasks = {}
    for sales, task in spread.collect():
        tasks.setdefault(task, []).append(sales)
    assert len(tasks) >= 8 and sum(map(len, tasks.values())) == 400
    assert all(own == sorted(own) for own in tasks.values())
    rows.unpersist()


def test_the_first_forecast_enriches_the_lines_once(spark, tmp_path, history, monkeypatch):
    calls, split = [], ml._split
    monkeypatch.setattr(ml, "_split", lambda *a: calls.append(a) or split(*a))
    data = save(spark, tmp_path, history)
    first = ml.predict_sales(spark, data)
    assert len(calls) == 1
    again = ml.predict_sales(spark, data)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0 < first.count()


def test_a_failed_check_keeps_the_published_table(spark, tmp_path, history):
    data = save(spark, tmp_path, history)
    before = pipeline.enrich_weekly_sales(spark, data)
    with pytest.raises(ValueError, match="distinct sales lines"):
        pipeline.publish_enriched(spark, data, before.limit(5), spark.createDataFrame(history, DEPT_SALES))
    with pytest.raises(ValueError, match="nulls"):
        pipeline.publish_enriched(spark, data, before.replace(0.0, None, ["cpi"]), spark.createDataFrame(history, DEPT_SALES))
    assert spark.read.parquet(pipeline.published_path(spark, data)).count() == len(history)


def test_csv_deliveries_may_differ_in_form(spark, tmp_path):
    # Two made-up deliveries of each table: other column orders, quoted names, a further column.
    texts = {
        "dept_sales": ["store,dept,week_date,weekly_sales,is_holiday,loaded_at\n"
                       "1,2,2023-10-27,1234567.89,false,2023-11-01T10:00:00.000001Z\n1,2,2023-10-27,1234567.89,false,2023-11-01T10:00:00.000002Z\n",
                       '"loaded_at","note","is_holiday","weekly_sales","week_date","dept","store"\r\n'
                       "2023-11-01T10:00:00.000001Z,again,false,1234567.89,2023-10-27,2,1\r\n2023-11-01T10:00:00Z,x,true,NA,2023-10-20,3,2\r\n"],
        "weekly_context": [",".join(WEEKLY_CONTEXT.names) + "\n1,2023-10-27,false,50.5,3.1,NA,1,2,3,4,200.25,5.5\n"],
        "stores": ['store,store_type,store_size\n1,"A ""x"", b ",1000\n', "store_size,store,store_type\nNA,2, na \n"]}
    for name, files in texts.items():
        (tmp_path / name).mkdir()
        for i, text in enumerate(files):
            (tmp_path / name / f"part {i}.csv").write_text(text, newline="")
    got = sorted(pipeline.enrich_from_csv(spark, str(tmp_path)).collect())
    assert [(r.store, r.dept, r.weekly_sales, r.store_type, r.store_size, r.markdown_total, r.cpi) for r in got] == [
        (1, 2, 1234567.89, 'A "x", b ', 1000, 10.0, 200.25)] * 2 + [(2, 3, None, " na ", None, 0.0, 0.0)]
    (tmp_path / "stores" / "bad.csv").write_text("3,C,5\n")
    with pytest.raises(ValueError, match="no header line"):
        read_csv(spark, str(tmp_path / "stores"), RAW_SCHEMAS["stores"])


def test_csv_deliveries_are_parsed_once(spark, tmp_path, history, monkeypatch):
    raw, enrich, inputs = read_raw(spark, save(spark, tmp_path / "tables", history)).as_dict(), pipeline.enrich, []
    for name in ("dept_sales", "weekly_context", "stores"):
        write_csv(raw[name], f"{tmp_path}/csv/{name}")
    monkeypatch.setattr(pipeline, "enrich", lambda *tables: inputs.extend(tables) or enrich(*tables))
    assert pipeline.enrich_from_csv(spark, f"{tmp_path}/csv").count() == len(history)
    assert len(inputs) == 3 and all(f.endswith(".parquet") for t in inputs for f in t.inputFiles())
