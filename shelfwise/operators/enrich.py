"""Building the enriched weekly-sales table.

Each distinct sales line gets the weekly context of its store and week (matched on store,
week and holiday flag, so a line whose flag disagrees finds none), the attributes of its
store, calendar parts and the markdown total; missing context values become 0.0.

Plan shape. The fact table is shuffled once, on (store, week_date, is_holiday) and a salt:

1. the distinct context keys of the lines are collected (a map-side aggregate, so only
   one small row per store-week crosses the network) and joined with the context and the
   store attributes; this side is about the size of the context table;
2. the lines are hash-partitioned on the keys and a salt drawn from the whole line, and
   identical lines are dropped inside those partitions: copies of a line share keys and
   salt, so they always meet and the de-duplication needs no shuffle of its own;
3. the join to the per-key table reuses that partitioning, so the lines are not moved
   again.

A store with a large share of the rows spreads over its weeks. The lines of each key are
counted along with step 1, and a key with more than a fraction of an average partition's share
gets as many salts as it takes to stay below it, so no key can burden one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import markdown_total
from shelfwise.operators.quality import require_columns
from shelfwise.sources.schemas import (
    CONTEXT_KEYS,
    CONTEXT_MEASURES,
    ENRICHED_COLUMNS,
    LINE_COLUMNS,
    REQUIRED_COLUMNS,
)


#: Lines that one task de-duplicates and joins. A repeated line takes few bytes in a shuffle but
#: some 500 in the hash tables of the task, so the bytes shuffled don't tell how much a task holds.
LINES_PER_TASK = 1_000_000

#: A key's lines are cut so that a part has at most this fraction of the average partition.
PARTS_OF_PARTITION = 4


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column counted once (nulls equal to nulls)."""
    return df.dropDuplicates()


def add_calendar(df: DataFrame, date_col: str = "week_date") -> DataFrame:
    """Calendar year, month and ISO week number of the week's date.

    The calendar year is paired with the ISO week, so 2021-01-01 is week 53 of 2021.
    """
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
    })


def add_markdown_total(df: DataFrame) -> DataFrame:
    """markdown_total: the five markdowns summed, missing ones as 0."""
    return df.withColumn("markdown_total", markdown_total())


def fill_context(df: DataFrame, value: float | None = 0.0) -> DataFrame:
    """Replace missing context measures with a constant; ``None`` keeps the nulls."""
    if value is None:
        return df
    return df.fillna(value, subset=CONTEXT_MEASURES)


def context_for_keys(keys: DataFrame, context: DataFrame, stores: DataFrame) -> DataFrame:
    """Context measures and store attributes for each (store, week_date, is_holiday) key.

    Context rows identical in every column count once. Keys without context keep null
    measures, and unknown stores null attributes.
    """
    ctx = distinct_rows(context.select(*CONTEXT_KEYS, *CONTEXT_MEASURES))
    attrs = stores.select("store", "store_type", "store_size")
    return keys.join(ctx, CONTEXT_KEYS, "left").join(attrs, "store", "left")


def _key_parts(rows: DataFrame, lines: int, tasks: int) -> DataFrame:
    """The context keys of ``rows`` with ``_parts``, over how many salts each one's rows are
    spread. As a part has a fixed share of all ``lines``, the keys with more than one are fewer
    than ``PARTS_OF_PARTITION`` for each of the ``tasks``, however large the table."""
    counts = rows.groupBy(*CONTEXT_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / max(lines, 1)
    return counts.select(*CONTEXT_KEYS, F.ceil(share * PARTS_OF_PARTITION * tasks).cast("int").alias("_parts"))


def enrich_rows(rows: DataFrame, context: DataFrame, stores: DataFrame,
                fill: float | None = 0.0, dedupe: bool = False) -> DataFrame:
    """Attach context, store attributes, calendar parts and markdown total to rows keyed by
    (store, week_date, is_holiday), optionally dropping identical rows first.

    With ``dedupe`` the rows are partitioned once, on the keys and a salt drawn from the
    whole row; both the de-duplication and the join run on that partitioning. Identical rows
    share a salt, while the many lines of one heavy key spread over its ``parts``, for each of
    which the key's context is repeated.
    """
    require_columns(rows, CONTEXT_KEYS, "rows")
    require_columns(context, REQUIRED_COLUMNS["weekly_context"], "weekly_context")
    require_columns(stores, REQUIRED_COLUMNS["stores"], "stores")
    if dedupe:
        spark, lines = rows.sparkSession, rows.count()
        cores = spark.sparkContext.defaultParallelism
        rounds = math.ceil(lines / (LINES_PER_TASK * cores))
        # Spark sizes the tasks of a small table, which one round of all cores can take.
        fixed = [rounds * cores] if rounds > 1 else []
        keys = _key_parts(rows, lines, *fixed or [int(spark.conf.get("spark.sql.shuffle.partitions"))])
        on = [*CONTEXT_KEYS, "_salt"]
        salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1))).cast("int")
        heavy = F.broadcast(keys.where("_parts > 1"))
        rows = rows.join(heavy, CONTEXT_KEYS, "left").select(*rows.columns, salt.alias("_salt")).repartition(*fixed, *on).dropDuplicates()
        per_key = context_for_keys(keys, context, stores).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
        per_key = (per_key.repartition(*fixed, *on) if fixed else per_key).hint("shuffle_hash")
    else:
        on, per_key = list(CONTEXT_KEYS), context_for_keys(rows.select(*CONTEXT_KEYS).distinct(), context, stores)
    joined = rows.join(per_key, on, "left").drop("_salt")
    out = add_markdown_total(add_calendar(joined))
    return fill_context(out, fill)


def enrich(sales: DataFrame, context: DataFrame, stores: DataFrame,
           fill: float | None = 0.0, keep: Sequence[str] = ()) -> DataFrame:
    """The enriched table: one row per distinct sales line, 20 columns and those of the lines
    named in ``keep``.

    ``weekly_sales``, ``store_type`` and ``store_size`` are never filled.
    """
    require_columns(sales, LINE_COLUMNS, "dept_sales")
    out = enrich_rows(sales.select(*LINE_COLUMNS), context, stores, fill, dedupe=True)
    return out.select(*ENRICHED_COLUMNS, *keep)
