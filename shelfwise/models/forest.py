"""The weekly-sales random forest as a Spark ML pipeline.

Stages: filling the numeric inputs that can be missing with exact medians, store-type indexing
(by frequency; null and unseen types share one extra index) and one-hot encoding (that extra
index is the dropped slot, so it encodes as all zeros), vector assembly, and the forest. Every
stage is fitted on the training rows only; the fitted ``PipelineModel`` scores any rows
carrying the model's columns, including future weeks without sales.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models.features import FOREST_NUMERIC, lower_medians

# Inputs that are never null: the keys (never null in the feed), calendar parts of the
# week's date and the holiday flag as a number. The others are filled.
NEVER_NULL = {"store", "dept", "is_holiday_num", "sales_year", "sales_month", "week_of_year"}
FILLED = [c for c in FOREST_NUMERIC if c not in NEVER_NULL]

PREDICTION_COLUMNS = ["store", "dept", "store_type", "sales_year", "sales_month",
                      "week_of_year", "weekly_sales", "prediction"]

#: Most training rows in one task. Training keeps each row in memory with its draws for all
#: trees, nearly 300 bytes, while the files that the rows come from are far more compact.
ROWS_PER_TASK = 500_000


def fit_preparation(train: DataFrame) -> PipelineModel:
    """What turns rows into the forest's 19-slot ``features``: ``FOREST_NUMERIC`` as plain
    numbers, then the one-hot store type.

    A null number becomes the exact lower middle of its column over the training rows. Context
    measures without a gap there, as in the enriched table, need no median; should one be
    missing later, it counts as 0, as it does in that table. The medians stand in an SQL
    statement, so the fitted preparation saves and loads like any other pipeline.
    """
    gaps = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FILLED]).first()
    medians = lower_medians(train, [c for c in FILLED if c == "store_size" or gaps[c]])
    fills = [f"coalesce(CAST({c} AS DOUBLE), {medians.get(c) or 0.0!r}D) AS {c}_filled" for c in FILLED]
    inputs = [f"{c}_filled" if c in FILLED else c for c in FOREST_NUMERIC]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(fills)} FROM __THIS__"),
        StringIndexer(inputCol="store_type", outputCol="type_index", handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], dropLast=True),
        VectorAssembler(inputCols=inputs + ["type_vector"], outputCol="features"),
    ]).fit(train)


def feature_vectors(preparation: PipelineModel, rows: DataFrame) -> DataFrame:
    """The forest's input for every regression row, as an array."""
    return preparation.transform(rows).select(
        "store", "dept", "week_of_year", "weekly_sales", vector_to_array("features").alias("features"))


def training_vectors(preparation: PipelineModel, train: DataFrame) -> DataFrame:
    """The forest's inputs and label for the training rows, spread evenly over enough tasks that
    none has many more than ``ROWS_PER_TASK``. The shuffle also keeps the finished vectors, so
    the passes of the training don't prepare them again.

    Rows are dealt out in turn by their place in ``train``, which must therefore come in the same
    order each time it is read, as files do. A plain ``repartition`` would sort all rows first."""
    vectors, tasks = preparation.transform(train).select("features", "weekly_sales"), math.ceil(train.count() / ROWS_PER_TASK)
    if tasks <= 1:
        return vectors
    cores = train.sparkSession.sparkContext.defaultParallelism
    tasks = math.ceil(tasks / cores) * cores
    return vectors.withColumn("_task", (F.monotonically_increasing_id() % tasks).cast("int")) \
        .repartitionById(tasks, "_task").drop("_task")


def fit_sales_forest(train: DataFrame, num_trees: int = 20, max_depth: int = 6, max_bins: int = 32,
                     subsampling_rate: float = 0.7, seed: int = 42) -> PipelineModel:
    """Fit the preparation and the forest on training rows."""
    preparation = fit_preparation(train)
    regressor = RandomForestRegressor(
        featuresCol="features", labelCol="weekly_sales", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        subsamplingRate=subsampling_rate, seed=seed, impurity="variance", bootstrap=True)
    forest = regressor.fit(training_vectors(preparation, train))
    return PipelineModel(stages=[*preparation.stages, forest])


def feature_names(model: PipelineModel) -> list[str]:
    """Slot names of the forest's input vector: the numeric inputs, then type_0, type_1..."""
    n_types = len(model.stages[1].labels)
    return FOREST_NUMERIC + [f"type_{i}" for i in range(n_types)]


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """How much each input slot matters to the forest (non-negative, summing to 1)."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    names = feature_names(model)
    rows = [(i, names[i] if i < len(names) else f"slot_{i}", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows with the fitted pipeline; keeps the reporting columns."""
    return model.transform(rows).select(*PREDICTION_COLUMNS)


def regression_metrics(pred: DataFrame, label: str = "weekly_sales",
                       prediction: str = "prediction", places: int | None = 4) -> DataFrame:
    """RMSE, MAE and R squared of predictions in one aggregation pass, to ``places`` or, with
    None, unrounded.

    R squared's total sum of squares is ``n * var_pop(y)``, which Spark accumulates with a
    numerically stable merge, so no second pass over the predictions is needed.
    """
    err = F.col(prediction) - F.col(label)
    one = pred.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        F.var_pop(label).alias("var_y"),
    )
    rounded = (lambda c: c) if places is None else (lambda c: F.round(c, places))
    return one.select(
        "rows",
        rounded(F.sqrt("mse")).alias("rmse"),
        rounded(F.col("mae")).alias("mae"),
        rounded(1 - F.try_divide(F.col("sse"), F.col("var_y") * F.col("rows"))).alias("r2"),
    )
