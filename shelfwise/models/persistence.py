"""Saving and loading fitted models (any Spark ML model or pipeline model), and telling
whether the data that a model was fitted on has changed since."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_model(model: MLWritable, path: str) -> str:
    """Write ``model`` to ``path``, replacing an earlier copy; returns the path."""
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved_pipeline(spark: SparkSession, path: str) -> PipelineModel | None:
    """The pipeline model saved at ``path``, or None if there is none."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return load_pipeline(path)


def fingerprint(*tables: DataFrame) -> str:
    """A name for the content of these tables that any changed, added or lost row changes.

    It is drawn from the number of rows and the sum of their hashes, in one pass without a
    shuffle of the rows, so neither the order of rows nor the files that hold them matter.
    """
    sums = [t.agg(F.lit(i).alias("table"), F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)")).alias("hashes")) for i, t in enumerate(tables)]
    rows = sorted(map(tuple, reduce(DataFrame.union, sums).collect()))
    return hashlib.sha256(repr([rows, [t.dtypes for t in tables]]).encode()).hexdigest()[:20]
