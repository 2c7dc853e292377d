"""Model jobs: the weekly-sales forest, store segmentation and their reports.

The training rows are written once to the storage zone (tagged train/test) and read
back, which cuts the enrichment lineage: every later pass (imputer, indexer, the forest's
own passes, scoring) reads those files, and a lost executor recomputes from them rather
than from the raw feed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models import clustering, diagnostics, features, forest, outlook
from shelfwise.models.persistence import fingerprint, load_pipeline, save_model, saved_pipeline
from shelfwise.operators.enrich import enrich_rows
from shelfwise.plans.reports import enriched
from shelfwise.sources.tables import dataset_zone, metrics_table, read_raw, write_parquet


# ----------------------------------------------------------------------- sales forest


def regression_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.regression_dataset(enriched(spark, data_dir))


def _work_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh folder for one call's intermediate table: a DataFrame returned earlier
    keeps reading its own files even after later calls."""
    return dataset_zone(spark, data_dir, "work", uuid.uuid4().hex, name)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_regression_dataset(enriched(spark, data_dir, keep=["loaded_at"]))


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _work_path(spark, data_dir, "regression_rows")
    write_parquet(_split(spark, data_dir), path)
    return spark.read.parquet(path)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regression row once, tagged ``train`` or ``test`` (20%, seed 42)."""
    return _split(spark, data_dir).select("store", "dept", "sales_year", "week_of_year", "weekly_sales", "split")


def impute_median_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each numeric forest input over the regression rows (within 0.1% in rank)."""
    return features.approx_medians(regression_dataset(spark, data_dir), features.FOREST_NUMERIC)


def index_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.type_index_table(regression_dataset(spark, data_dir))


def forest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales forest's input vectors for all regression rows, prepared as in its training."""
    rows = _split_rows(spark, data_dir)
    return forest.feature_vectors(forest.fit_preparation(rows.where("split = 'train'")), rows)


def _trained(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    rows = _split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return forest.fit_sales_forest(train), train, test


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a model fitted on the sales lines, context and stores as they are now is kept.
    Changed data leads to another folder, so no model ever meets data it doesn't know."""
    raw = read_raw(spark, data_dir)
    return dataset_zone(spark, data_dir, "models", name, fingerprint(raw.dept_sales, raw.weekly_context, raw.stores))


def fit_sales_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the training rows, keep it in the storage zone for scoring, and
    report each input slot's importance."""
    path = _model_path(spark, data_dir, "sales_forest")
    model, _, _ = _trained(spark, data_dir)
    save_model(model, path)
    return forest.importances(spark, model)


def _saved_model(spark: SparkSession, data_dir: str, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved for the data as it is now, fitted and saved first if there is none."""
    path = _model_path(spark, data_dir, name)
    model = saved_pipeline(spark, path)
    if model is None:
        save_model(fit(), path)
        model = load_pipeline(path)
    return model


def _saved_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    return _saved_model(spark, data_dir, "sales_forest", lambda: _trained(spark, data_dir)[0])


def predict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the forest saved for this data. If there is none yet, it is fitted
    and saved first, and the test rows are those written then, not enriched a second time."""
    path = _model_path(spark, data_dir, "sales_forest")
    model = saved_pipeline(spark, path)
    if model is not None:
        return forest.predict(model, _split(spark, data_dir).where(F.col("split") == "test"))
    model, _, test = _trained(spark, data_dir)
    return forest.predict(load_pipeline(save_model(model, path)), test)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.regression_metrics(predict_sales(spark, data_dir))


def train_sales_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit on the training rows, save the model (overwriting), write the held-out
    predictions and report the test error."""
    path = _model_path(spark, data_dir, "sales_forest")
    model, _, test = _trained(spark, data_dir)
    save_model(model, path)
    pred_path = dataset_zone(spark, data_dir, "test_predictions")
    write_parquet(forest.predict(model, test), pred_path)
    metrics = forest.regression_metrics(spark.read.parquet(pred_path))
    return metrics.withColumnRenamed("rows", "test_rows")


def score_unlabelled_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every unlabelled store-department week with the saved forest; the
    weeks are enriched like sales lines first. The forecasts are written to the zone."""
    model = _saved_forest(spark, data_dir)
    raw = read_raw(spark, data_dir)
    weeks = enrich_rows(raw.unlabelled_weeks, raw.weekly_context, raw.stores)
    scored = model.transform(features.model_columns(weeks)).select(
        "store", "dept", "week_date", "is_holiday", "prediction")
    path = dataset_zone(spark, data_dir, "forecasts")
    write_parquet(scored, path)
    return spark.read.parquet(path)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, save it, load it back, and score the test rows both with the model as
    fitted and with the loaded one."""
    path = _model_path(spark, data_dir, "sales_forest")
    model, _, test = _trained(spark, data_dir)
    reloaded = load_pipeline(save_model(model, path))
    before = model.transform(test).select(*test.columns, F.col("prediction").alias("_before"))
    return reloaded.transform(before).select(
        "store", "dept", "week_of_year", "weekly_sales", F.col("_before").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"))


def _department_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department weeks as saved. Their totals are saved before them, so the sales lines are
    added up once."""
    raw = read_raw(spark, data_dir)
    totals, path = (_work_path(spark, data_dir, name) for name in ("week_totals", "department_weeks"))
    write_parquet(outlook.week_totals(raw.dept_sales), totals)
    write_parquet(outlook.totals_with_inputs(spark.read.parquet(totals), raw.weekly_context, raw.stores), path)
    return spark.read.parquet(path)


def backtest_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a forest that knows only earlier weeks on the latest 39, beside that of
    repeating last year's sales. Errors are null if there is nothing to train on."""
    weeks = _department_weeks(spark, data_dir)
    start = outlook.test_start(weeks)
    train, test = weeks.where(F.col("week_date") < F.lit(start)), weeks.where(F.col("week_date") >= F.lit(start))
    (n_train,), (first, n_test) = train.agg(F.count("*")).first(), test.agg(F.min("week_date"), F.count("*")).first()
    errors = [None] * 6
    if n_train:
        path = _work_path(spark, data_dir, "backtest")
        write_parquet(forest.fit_sales_forest(train).transform(outlook.naive_forecast(test, weeks, train)).select(
            "weekly_sales", "prediction", "naive"), path)
        scored = spark.read.parquet(path)
        errors = [e for c in ("prediction", "naive") for e in forest.regression_metrics(scored, prediction=c).first()[1:]]
    names = [f"{kind}{error} double" for kind in ("", "naive_") for error in ("rmse", "mae", "r2")]
    return metrics_table(spark, [(first, n_train, n_test, *errors)],
                         f"first_test_week date, train_rows bigint, test_rows bigint, {', '.join(names)}")


def sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales of every store and coming week against the same week a year earlier."""
    raw, weeks = read_raw(spark, data_dir), _department_weeks(spark, data_dir)
    model = _saved_model(spark, data_dir, "outlook_forest", lambda: forest.fit_sales_forest(weeks))
    coming = outlook.forest_inputs(raw.unlabelled_weeks, raw.weekly_context, raw.stores)
    return outlook.outlook(model, coming, weeks)


def weekly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.weekly_accuracy(predict_sales(spark, data_dir))


def actual_vs_predicted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.actual_vs_predicted(predict_sales(spark, data_dir))


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.prediction_range(predict_sales(spark, data_dir))


def sales_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.residuals(predict_sales(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.residual_histogram(sales_residuals(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.residual_density(sales_residuals(spark, data_dir))


# ----------------------------------------------------------------- store segmentation


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.store_features(enriched(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _work_path(spark, data_dir, "store_features")
    write_parquet(store_features(spark, data_dir), path)
    return spark.read.parquet(path)


def _prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    profiles = _profiles(spark, data_dir)
    prep = clustering.fit_preparation(profiles)
    save_model(prep, dataset_zone(spark, data_dir, "models", "store_preparation"))
    return profiles, prep.transform(profiles)


def prepare_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, encode and standardise store profiles; the fitted preparation is saved."""
    _, prepared = _prepared(spark, data_dir)
    return clustering.as_arrays(prepared)


def _clustered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    profiles, prepared = _prepared(spark, data_dir)
    model, clustered = clustering.cluster(prepared)
    save_model(model, dataset_zone(spark, data_dir, "models", "store_kmeans"))
    return profiles, clustered


def cluster_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clustered = _clustered(spark, data_dir)
    return clustered.select("store", "store_type", "cluster").orderBy("cluster", "store")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clustered = _clustered(spark, data_dir)
    return clustering.silhouette(clustered)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles, clustered = _clustered(spark, data_dir)
    return clustering.cluster_summary(clustered, profiles)


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole segmentation: write the store profiles, save the preparation and k-means
    models, write the silhouette and the per-cluster summary, and return the clusters."""
    profiles, clustered = _clustered(spark, data_dir)
    write_parquet(profiles, dataset_zone(spark, data_dir, "store_features"))
    path = dataset_zone(spark, data_dir, "store_clusters")
    write_parquet(clustered.select("store", "store_type", "cluster"), path)
    clusters = spark.read.parquet(path)
    write_parquet(clustering.silhouette(clustered),
                  dataset_zone(spark, data_dir, "store_silhouette"))
    write_parquet(clustering.cluster_summary(clusters, profiles),
                  dataset_zone(spark, data_dir, "cluster_summary"))
    return clusters.orderBy("cluster", "store")


def load_store_kmeans(spark: SparkSession, data_dir: str) -> KMeansModel:
    return KMeansModel.load(dataset_zone(spark, data_dir, "models", "store_kmeans"))
