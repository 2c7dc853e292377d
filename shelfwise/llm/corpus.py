"""Helpers that the corpus operations share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, read as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the session's checkpoint folder.

    All later readers see the same rows, and a lost executor costs no recomputation.
    The folder is the one named by ``spark.checkpoint.dir``; a session without one gets a
    folder in its warehouse.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", f"{warehouse}/checkpoints"))
    return df.checkpoint()


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores in front until no column is called that."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_small(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               most_rows: int = 200_000) -> DataFrame:
    """Join with a pinned table of short rows: broadcast if it has at most ``most_rows``,
    else left to the planner, which shuffles both sides and splits skewed keys."""
    return large.join(F.broadcast(small) if small.count() <= most_rows else small, on, how)
