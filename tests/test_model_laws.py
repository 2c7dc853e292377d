"""Laws the model jobs must satisfy on the sf0.01 tables, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.models import  forest
from shelfwise.plans import ml


@pytest.fixture(scope="module")
def trained(spark, sf001):
    model, train, test = ml._trained(spark, sf001)
    pred = forest.predict(model, test).toPandas()
    return model, train, test, pred


def test_split_share_and_predictions_within_training_range(spark, trained):
    _, train, test, pred = trained
    n_train, n_test = train.count(), test.count()
    assert abs(n_test / (n_train + n_test) - 0.2) < 0.01
    lo, hi = train.agg(F.min("weekly_sales"), F.max("weekly_sales")).first()
    assert pred.prediction.between(lo, hi).all()


def test_metrics_equal_their_formulas(spark, trained):
    _, _, _, pred = trained
    got = forest.regression_metrics(spark.createDataFrame(pred)).first()
    y, p = pred.weekly_sales.to_numpy(), pred.prediction.to_numpy()
    rmse = math.sqrt(np.mean((p - y) ** 2))
    mae = np.mean(np.abs(p - y))
    r2 = 1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2)
    assert got.rows == len(pred)
    assert (got.rmse, got.mae, got.r2) == (round(rmse, 4), round(mae, 4), round(r2, 4))
    assert got.rmse >= got.mae >= 0 and 0 < got.r2 <= 1


def test_scoring_uses_the_saved_forest(spark, sf001, monkeypatch):
    ml.fit_sales_forest(spark, sf001)
    monkeypatch.setattr(ml.forest, "fit_sales_forest", None)
    first, second = (ml.predict_sales(spark, sf001) for _ in range(2))
    assert first.exceptAll(second).count() == 0 and first.count() == second.count() > 0
    weeks = ml.weekly_forecast_accuracy(spark, sf001).toPandas()
    assert weeks.test_rows.sum() == first.count()
    rows = ml.sales_residuals(spark, sf001).toPandas()
    assert abs(weeks.bias.sum() - rows.residual.sum()) < 1e-6 * rows.residual.abs().sum()
