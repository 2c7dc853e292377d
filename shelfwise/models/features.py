"""Model inputs: the regression rows, the train/test split, medians, the store-type
encoding, the forest's input vectors and the per-store operating profile."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import (
    flag_number,
    money,
    money_mean,
    money_stddev,
    money_sum_cents,
    r2,
    r4,
    ratio,
)
from shelfwise.operators.ranking import rank_within
from shelfwise.sources.schemas import CONTEXT_MEASURES, LINE_COLUMNS

# Numeric inputs of the sales forest, in slot order; the store-type one-hot follows.
FOREST_NUMERIC = [
    "store", "dept", "store_size", "is_holiday_num", "sales_year", "sales_month",
    "week_of_year", *CONTEXT_MEASURES,
]

REGRESSION_COLUMNS = [
    "store", "dept", "store_type", "store_size", "is_holiday", "sales_year", "sales_month",
    "week_of_year", *CONTEXT_MEASURES, "weekly_sales", "is_holiday_num",
]

# Numeric inputs of store clustering, in slot order; the store-type one-hot follows.
STORE_NUMERIC = [
    "store_size", "total_departments", "avg_store_week_sales", "sales_per_size",
    "coefficient_variation", "avg_markdown", "holiday_sales_ratio",
]


def model_columns(rows: DataFrame) -> DataFrame:
    """Enriched-shaped rows renamed to the model's columns (calendar parts as
    ``sales_year``/``sales_month``) with the holiday flag as 1.0/0.0."""
    return rows.withColumnsRenamed({"year": "sales_year", "month": "sales_month"}) \
        .withColumn("is_holiday_num", flag_number("is_holiday"))


def valid_sales(rows: DataFrame) -> DataFrame:
    """Rows with a known, non-negative sales value: what the models learn from. (The
    business questions keep returns and other negative lines.)"""
    return rows.where(F.col("weekly_sales").isNotNull() & (F.col("weekly_sales") >= 0))


def regression_dataset(e: DataFrame) -> DataFrame:
    """Enriched rows with known, non-negative sales, projected to the model's columns."""
    return model_columns(valid_sales(e)).select(*REGRESSION_COLUMNS)


def split_regression_dataset(e: DataFrame) -> DataFrame:
    """The regression rows with their ``split``. ``e`` also has the lines' ``loaded_at``: each
    sales line has a draw of its own, even where only the time of its arrival sets it apart."""
    return model_columns(valid_sales(split_rows(e, LINE_COLUMNS))).select(*REGRESSION_COLUMNS, "split")


def split_rows(rows: DataFrame, identity: list[str] | None = None, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each row ``train`` or ``test`` at random with probability ``test_fraction``.

    The draw is a seeded 64-bit hash of the columns ``identity`` (all columns by default),
    mapped to [0, 1). Unlike a per-partition random generator it does not depend on how the
    rows are partitioned or ordered, so a recomputed partition (after a lost executor, or in a
    second pass) gives every row the same side and the two sets never overlap. Rows that agree
    in ``identity`` land on the same side.
    """
    h = F.xxhash64(*[F.col(c) for c in identity or rows.columns], F.lit(seed))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return rows.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))


def approx_medians(rows: DataFrame, cols: list[str], relative_error: float = 0.001) -> DataFrame:
    """Median of each column in one pass: a value whose rank is within
    ``relative_error * n`` of the middle; null for a column with no values."""
    accuracy = int(round(1 / relative_error))
    one = rows.agg(*[
        F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("median")) for c in cols]
    return one.select(F.inline(F.array(*entries)))


def lower_medians(rows: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact lower middle of each column's non-null values (the middle one for an odd
    count); None for a column without values.

    One pass takes a ``percentile_approx`` guess per column and two values a little below and
    above it, a second counts the values on either side of these. A guess with fewer than
    ``k`` values below it and at least ``k`` at or below it (``k`` the lower middle rank) is
    exact; that holds mostly for columns with repeated values. For the others, only the values
    between the two bounds, a few in ten thousand, are sorted and counted up to ``k``
    (``rank_within``). A few numbers per column come back to the Spark driver.
    """
    if not cols:
        return {}
    near = 2 / accuracy
    first = rows.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(
        F.col(c).cast("double"), [max(0.5 - near, 0.0), 0.5, min(0.5 + near, 1.0)], accuracy).alias("at")).alias(c) for c in cols]).first()
    known = {c: first[c] for c in cols if first[c]["n"]}
    out: dict[str, float | None] = dict.fromkeys(cols)
    if not known:
        return out
    counted = rows.agg(*[F.array(*[F.count_if(F.col(c) < x) for x in found["at"]], *[F.count_if(F.col(c) <= x) for x in found["at"]]).alias(c)
                         for c, found in known.items()]).first()
    ranges: dict[str, tuple[float, float, int]] = {}
    for c, found in known.items():
        k, (below, below_guess, _, _, upto_guess, upto) = (found["n"] + 1) // 2, counted[c]
        if below_guess < k <= upto_guess:
            out[c] = float(found["at"][1])
        elif below < k <= upto:
            ranges[c] = (found["at"][0], found["at"][2], k - below)
        else:
            ranges[c] = (-math.inf, math.inf, k)
    return out | (_kth_values(rows, ranges) if ranges else {})


def lower_median(rows: DataFrame, col: str, accuracy: int = 10000) -> float | None:
    """Exact lower middle of one column (see ``lower_medians``)."""
    return lower_medians(rows, [col], accuracy)[col]


def _kth_values(rows: DataFrame, ranges: dict[str, tuple[float, float, int]]) -> dict[str, float]:
    """For each column's (low, high, k), the k-th smallest of its values from low to high."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.when(F.col(c).between(low, high), F.col(c).cast("double")).alias("value"))
                        for c, (low, high, _) in ranges.items()])
    counts = rows.select(F.inline(F.filter(entries, lambda x: x.value.isNotNull()))).groupBy("column", "value").agg(F.count("*").alias("n"))
    upto = rank_within(counts, ["column"], [("value", "asc")], running_sum=("n", "upto"))
    reached = reduce(lambda a, b: a | b, [(F.col("column") == c) & (F.col("upto") >= k) for c, (_, _, k) in ranges.items()])
    return {r.column: r.value for r in upto.where(reached).groupBy("column").agg(F.min("value").alias("value")).collect()}


def type_index_table(rows: DataFrame) -> DataFrame:
    """Index of each store type: labels numbered 0, 1, ... by row count descending, ties
    by label; null (and any unseen label) takes the next number. ``type_vector`` has one
    slot per label, 1.0 at the label's index; null is all zeros.

    The windows below see one row per distinct store type, never the rows themselves.
    """
    counts = rows.groupBy("store_type").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("store_type").isNull(), F.col("rows").desc(),
                           F.col("store_type").asc())
    labels = F.count("store_type").over(whole)
    indexed = counts.select("store_type", "rows",
                            (F.row_number().over(order) - 1).cast("int").alias("type_index"),
                            labels.alias("_labels"))
    vec = F.transform(F.sequence(F.lit(0), F.col("_labels").cast("int") - 1),
                      lambda i: F.when(i == F.col("type_index"), 1.0).otherwise(0.0))
    vec = F.when(F.col("_labels") > 0, vec).otherwise(F.array().cast("array<double>"))
    return indexed.select("store_type", "rows", "type_index", vec.alias("type_vector"))


def store_features(e: DataFrame) -> DataFrame:
    """One operating profile per store from its rows with known, non-negative sales.

    ``w`` is the exact total per store and week. Per store: distinct departments, total
    sales, mean and coefficient of variation of ``w`` (null with one week or a zero
    mean), sales per square foot, mean markdown total over rows and the holiday share of
    sales (a fraction). The fact is aggregated once, to store-week; everything after that
    runs on this small result. A store-week carries the set of its departments.
    """
    valid = valid_sales(e)
    keys = ["store", "store_type", "store_size"]
    weekly = valid.groupBy(*keys, "week_date").agg(
        money_sum_cents("weekly_sales").alias("w"),
        money_sum_cents(F.when(F.col("is_holiday"), F.col("weekly_sales")).otherwise(0.0))
        .alias("h"),
        money_sum_cents("markdown_total").alias("m"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("dept").alias("depts"),
    )
    per_store = weekly.groupBy(*keys).agg(
        F.count("w").alias("weeks"), F.sum("w").alias("s"), F.sum(F.col("w") * F.col("w")).alias("q"),
        F.sum("h").alias("h"), F.sum("m").alias("m"), F.sum("rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_set("depts")))).cast("long").alias("total_departments"),
    )
    mean_w = money_mean("s", "weeks")
    sd_w = money_stddev("weeks", "s", "q")
    return per_store.select(
        "store", "store_type", "store_size", "total_departments",
        r2(money("s")).alias("total_sales"),
        r2(mean_w).alias("avg_store_week_sales"),
        r4(ratio(money("s"), "store_size")).alias("sales_per_size"),
        r4(ratio(sd_w, mean_w)).alias("coefficient_variation"),
        r2(money_mean("m", "rows")).alias("avg_markdown"),
        r4(ratio(money("h"), money("s"))).alias("holiday_sales_ratio"),
    ).orderBy("store")
