import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfwise.models import  features, forest
from tests.conftest import enriched_rows


def test_lower_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert features.lower_median(df, "x") == 2.0
    assert features.lower_median(df.where("x IS NULL"), "x") is None


def test_type_index_by_frequency_with_null_last(spark):
    df = spark.createDataFrame([(t,) for t in ["A", "A", "B", "B", "C", None]], "store_type string")
    got = {r.store_type: (r.type_index, r.type_vector) for r in features.type_index_table(df).collect()}
    assert got == {"A": (0, [1.0, 0.0, 0.0]), "B": (1, [0.0, 1.0, 0.0]),
                   "C": (2, [0.0, 0.0, 1.0]), None: (3, [0.0, 0.0, 0.0])}


def test_forest_pipeline_encodes_unseen_and_null_types_as_zeros(spark):
    rows = [(t, float(i)) for i, t in enumerate(["A", "A", "B", "B", "C"])]
    train = spark.createDataFrame(rows, "store_type string, weekly_sales double")
    for c in features.FOREST_NUMERIC:
        train = train.withColumn(c, F.lit(1.0))
    model = forest.fit_sales_forest(train, num_trees=2, max_depth=2)
    apply = spark.createDataFrame([("A",), ("C",), ("Z",), (None,)], "store_type string")
    for c in features.FOREST_NUMERIC:
        apply = apply.withColumn(c, F.lit(1.0))
    out = model.transform(apply.withColumn("weekly_sales", F.lit(0.0))).collect()
    assert [r.type_index for r in out] == [0.0, 2.0, 3.0, 3.0]
    assert [r.type_vector.toArray().tolist() for r in out][2:] == [[0.0, 0.0, 0.0]] * 2


def test_regression_metrics(spark):
    pred = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "weekly_sales double, prediction double")
    r = forest.regression_metrics(pred).first()
    assert (r.rows, r.rmse, r.mae, r.r2) == (3, 1.1547, 0.6667, -1.0)


def test_split_is_reproducible_disjoint_and_near_the_fraction(spark):
    rows = spark.range(20000).select(F.col("id").alias("store"), (F.col("id") % 7).alias("dept"))
    a = features.split_rows(rows)
    b = features.split_rows(rows.repartition(5))
    joined = a.join(b.withColumnRenamed("split", "s2"), ["store", "dept"])
    assert joined.where("split != s2").count() == 0
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01


def test_forest_learns_a_planted_signal_and_reloads(spark, tmp_path):
    rows = spark.range(4000).select(
        (F.col("id") % 20 + 1).alias("dept"), (F.col("id") % 13).alias("store"))
    rows = rows.withColumn("weekly_sales", F.col("dept") * 1000.0 + F.col("store"))
    rows = rows.withColumn("store_type", F.when(F.col("store") % 2 == 0, "A").otherwise("B"))
    # The department drives sales; several context columns carry the same signal, so the
    # forest's per-split feature sampling (a third of the slots) usually sees it.
    for c in features.FOREST_NUMERIC:
        if c in ("temperature", "fuel_price", "cpi", "unemployment", "markdown1", "markdown2"):
            rows = rows.withColumn(c, F.col("dept") * 1.0)
        elif c not in ("dept", "store"):
            rows = rows.withColumn(c, F.lit(0.0))
    split = features.split_rows(rows)
    model = forest.fit_sales_forest(split.where("split = 'train'"))
    test = split.where("split = 'test'")
    metrics = forest.regression_metrics(model.transform(test)).first()
    assert metrics.r2 > 0.8
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test).select("prediction").collect()
    assert again == model.transform(test).select("prediction").collect()


def test_lower_median_exact_path(spark):
    df = spark.range(1, 1002).select((F.col("id") * 3).cast("double").alias("x"))
    # A coarse guess fails its check and the distributed exact path answers.
    assert features.lower_median(df, "x", accuracy=1) == 1503.0
    assert features.lower_median(df.where("x <= 3000"), "x", accuracy=1) == 1500.0


def test_store_features_count_departments_of_any_code(spark):
    weeks = [date(2022, 3, 4), date(2022, 3, 11)]
    rows = [{"dept": d, "week_date": w} for w, depts in zip(weeks, [(1, 99, 128), (1, 128, 4000)]) for d in depts]
    assert features.store_features(enriched_rows(spark, rows)).first().total_departments == 4
