"""Jobs without a reference statement, checked against brute force or their laws."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.models import features
from shelfwise.plans import ml
from shelfwise.sources.tables import read_raw


def test_approximate_medians_are_within_a_thousandth_in_rank(spark, sf001):
    rows = ml.regression_dataset(spark, sf001).toPandas()
    got = {r.column_name: r.median for r in ml.impute_median_values(spark, sf001).collect()}
    assert list(got) == features.FOREST_NUMERIC
    for c, m in got.items():
        v = np.sort(rows[c].dropna().to_numpy(dtype=float))
        n = len(v)
        lo, hi = np.searchsorted(v, m, "left") + 1, np.searchsorted(v, m, "right")
        k = (n + 1) // 2
        assert m in v and (lo - 0.001 * n - 1 <= k <= hi + 0.001 * n + 1)


def test_importances_and_forecasts(spark, sf001):
    imp = ml.fit_sales_forest(spark, sf001).collect()
    assert [r.slot for r in imp] == list(range(19))
    assert all(r.importance >= 0 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9
    top = {r.feature for r in sorted(imp, key=lambda r: -r.importance)[:3]}
    assert "dept" in top
    forecasts = ml.score_unlabelled_weeks(spark, sf001)
    weeks = read_raw(spark, sf001).unlabelled_weeks
    assert forecasts.count() == weeks.count()
    assert forecasts.where(F.col("prediction").isNull()).count() == 0
    keys = ["store", "dept", "week_date", "is_holiday"]
    assert forecasts.select(*keys).exceptAll(weeks.select(*keys)).count() == 0
    train = ml._split_rows(spark, sf001).where("split = 'train'")
    lo, hi = train.agg(F.min("weekly_sales"), F.max("weekly_sales")).first()
    assert forecasts.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_round_trip_and_residuals(spark, sf001):
    both = ml.model_round_trip(spark, sf001)
    assert both.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    res = ml.sales_residuals(spark, sf001)
    assert res.where(F.col("residual") != F.col("prediction") - F.col("weekly_sales")).count() == 0


def test_prepared_store_vectors_are_standardised(spark, sf001):
    prepared = ml.prepare_store_features(spark, sf001).toPandas()
    raw = np.array(prepared.raw_features.tolist())
    std = np.array(prepared.features.tolist())
    assert raw.shape[1] == 10 and not np.isnan(raw).any()
    for j in range(raw.shape[1]):
        sd = raw[:, j].std(ddof=1)
        expected = (raw[:, j] - raw[:, j].mean()) / sd if sd > 0 else np.zeros(len(raw))
        assert np.allclose(std[:, j], expected, atol=1e-9)
