"""Business questions over the enriched table.

Every function takes the enriched table ``e`` (see ``operators.enrich``) and returns a
DataFrame; thresholds are keyword arguments. Conventions shared by all of them:

* ``ws`` is ``weekly_sales``; sums and means skip null sales and are exact in cents
  (``functions.exprs``); ``r2``/``r4`` round half-up; a name reused in a later formula
  stands for its rounded value, as a reader of the report would compute it;
* a null store type is a group of its own;
* distinct counts are computed by aggregating at the finer grain first (for example
  store and department) and counting rows of that small result, so the fact table goes
  through one map-side-combined aggregation and never through an ``Expand``;
* windows run over aggregated rows only. Where a window's groups grow with the data (all
  stores of a type, all stores of a year) the ranking goes through ``operators.ranking``;
  where a rank filter keeps the top few, Spark pushes a per-partition limit below the
  shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import (
    cents,
    cpi_group,
    fuel_group,
    money,
    money_mean,
    money_square_sum,
    money_stddev,
    money_sum_cents,
    pct,
    r2,
    r4,
    ratio,
    recode_flag,
    size_group,
    unemployment_group,
)
from shelfwise.operators.layout import colocate
from shelfwise.operators.ranking import rank_within

WS = "weekly_sales"


def _sales_moments(prefix: str = "") -> list[Column]:
    """Exact cent total and non-null count of weekly sales."""
    return [money_sum_cents(WS).alias(f"{prefix}cents"), F.count(WS).alias(f"{prefix}n")]


# --------------------------------------------------------------------------- stores


def store_segments(e: DataFrame, tiles: int = 4, top_n: int = 5) -> DataFrame:
    """Leading stores of each type: those in the first sales quartile of their type, and
    the ``top_n`` most sales-per-square-foot efficient ones.

    The quartile splits the type's stores, ordered by total sales descending and store id,
    into ``tiles`` near-equal buckets, earlier buckets one larger; the efficiency rank is
    the dense rank of sales per square foot, descending, nulls last.
    """
    per_dept = e.groupBy("store", "store_type", "store_size", "dept").agg(*_sales_moments())
    per_store = per_dept.groupBy("store", "store_type", "store_size").agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"),
        F.count("*").alias("total_departments"))
    stats = per_store.select(
        "store", "store_type", "store_size", "total_departments",
        r2(money("cents")).alias("total_sales"),
        r2(money_mean("cents", "n")).alias("avg_weekly_sales"),
        r4(ratio(money("cents"), "store_size")).alias("sales_per_size"),
    )
    ranked = rank_within(stats, ["store_type"], [("total_sales", "desc"), ("store", "asc")],
                         row_number="_pos", group_size="_stores")
    ranked = rank_within(ranked, ["store_type"], [("sales_per_size", "desc_nulls_last")],
                         dense_rank="efficiency_rank_in_type")
    q = F.floor(F.col("_stores") / tiles)
    r = F.col("_stores") % tiles
    big = r * (q + 1)
    quartile = F.when(F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor(F.try_divide(F.col("_pos") - 1 - big, q)) + 1)
    out = ranked.withColumn("sales_quartile_in_type", quartile.cast("int")) \
        .where((F.col("sales_quartile_in_type") == 1)
               | (F.col("efficiency_rank_in_type") <= top_n))
    return out.select(
        "store", "store_type", size_group("store_size").alias("size_group"), "store_size",
        "total_departments", "total_sales", "avg_weekly_sales", "sales_per_size",
        "sales_quartile_in_type", "efficiency_rank_in_type",
    ).orderBy("store_type", "efficiency_rank_in_type", F.col("total_sales").desc(), "store")


def store_week_totals(e: DataFrame) -> DataFrame:
    """Weekly total sales per store: the series behind volatility and store profiles.

    ``week_sales`` is null when every line of the week has null sales; ``lines`` counts
    enriched rows and ``departments`` distinct departments. Not rounded.
    """
    per_dept = e.groupBy("store", "week_date", "store_type", "dept").agg(
        *_sales_moments(), F.count("*").alias("rows"))
    per_week = per_dept.groupBy("store", "week_date", "store_type").agg(
        F.sum("cents").alias("cents"), F.sum("rows").alias("lines"),
        F.count("*").alias("departments"))
    return per_week.select(
        "store", "week_date", "store_type", money("cents").alias("week_sales"),
        "lines", "departments")


def store_volatility(e: DataFrame, min_weeks: int = 30, top_n: int = 5) -> DataFrame:
    """Most volatile stores of each type by the coefficient of variation of weekly store
    sales (calendar year and ISO week), among stores with at least ``min_weeks`` weeks."""
    weekly = e.groupBy("store", "store_type", "year", "week_of_year").agg(
        money_sum_cents(WS).alias("cents"))
    # w = r2(weekly total) is already exact to the cent, so its cents are the total's.
    per_store = weekly.groupBy("store", "store_type").agg(
        F.count("*").alias("total_weeks"),
        F.count("cents").alias("n"),
        F.sum("cents").alias("s"),
        F.sum(F.col("cents") * F.col("cents")).alias("q"),
    ).where(F.col("total_weeks") >= min_weeks)
    mean = money_mean("s", "n")
    sd = money_stddev("n", "s", "q")
    stats = per_store.select(
        "store", "store_type", "total_weeks",
        r2(mean).alias("avg_store_week_sales"),
        r2(sd).alias("std_store_week_sales"),
        r4(ratio(sd, mean)).alias("coefficient_variation"),
    )
    w = Window.partitionBy("store_type").orderBy(F.col("coefficient_variation").desc_nulls_last())
    ranked = stats.withColumn("volatility_rank", F.dense_rank().over(w)) \
        .where(F.col("volatility_rank") <= top_n)
    return ranked.select(
        "store", "store_type", "avg_store_week_sales", "std_store_week_sales",
        "coefficient_variation", "total_weeks", "volatility_rank",
    ).orderBy("store_type", "volatility_rank", "store")


def promo_dependency(e: DataFrame, top_n: int = 5) -> DataFrame:
    """Stores of each type whose sales depend most on markdown weeks.

    Stores with no positive total are dropped before ranking; the rank is the dense rank
    of promotional sales over total sales (unrounded), descending, within the type.
    """
    promo = F.col("markdown_total") > 0
    per_store = e.groupBy("store", "store_type").agg(
        money_sum_cents(WS).alias("cents"),
        money_sum_cents(F.when(promo, F.col(WS))).alias("promo_cents"),
        F.count("*").alias("rows"),
        F.count_if(promo).alias("promo_rows"),
    )
    total = r2(money("cents"))
    promo_total = r2(F.coalesce(money("promo_cents"), F.lit(0.0)))
    stats = per_store.select(
        "store", "store_type", total.alias("total_sales"), promo_total.alias("promo_sales"),
        "rows", "promo_rows",
    ).where(F.col("total_sales") > 0)
    w = Window.partitionBy("store_type").orderBy(
        (F.col("promo_sales") / F.col("total_sales")).desc_nulls_last())
    ranked = stats.withColumn("promo_dependency_rank", F.dense_rank().over(w)) \
        .where(F.col("promo_dependency_rank") <= top_n)
    return ranked.select(
        "store", "store_type", "total_sales", "promo_sales",
        r2(F.col("promo_sales") / F.col("total_sales") * 100).alias("promo_sales_ratio"),
        r2(F.col("promo_rows") / F.col("rows") * 100).alias("promo_record_ratio"),
        "promo_dependency_rank",
    ).orderBy("store_type", "promo_dependency_rank", "store")


# ----------------------------------------------------------------- type and size bands


def markdown_lift(e: DataFrame) -> DataFrame:
    """Mean sales with and without markdowns per store type and size band, and the lift.

    A row is in the markdown arm when ``markdown_total > 0`` and in the other arm when it
    is exactly 0; a negative total is in neither.
    """
    m = F.col("markdown_total")
    grouped = e.groupBy("store_type", size_group().alias("size_group")).agg(
        F.count("*").alias("total_records"),
        F.count_if(m > 0).alias("records_with_markdown"),
        F.count_if(m == 0).alias("records_without_markdown"),
        money_sum_cents(F.when(m > 0, m)).alias("m_cents"),
        F.count(F.when(m > 0, m)).alias("m_n"),
        money_sum_cents(F.when(m > 0, F.col(WS))).alias("with_cents"),
        F.count(F.when(m > 0, F.col(WS))).alias("with_n"),
        money_sum_cents(F.when(m == 0, F.col(WS))).alias("without_cents"),
        F.count(F.when(m == 0, F.col(WS))).alias("without_n"),
    )
    stats = grouped.select(
        "store_type", "size_group", "total_records", "records_with_markdown",
        "records_without_markdown",
        r2(money_mean("m_cents", "m_n")).alias("avg_markdown_when_used"),
        r2(money_mean("with_cents", "with_n")).alias("avg_sales_with_markdown"),
        r2(money_mean("without_cents", "without_n")).alias("avg_sales_without_markdown"),
    ).where(F.col("avg_sales_with_markdown").isNotNull()
            & F.col("avg_sales_without_markdown").isNotNull()
            & (F.col("avg_sales_without_markdown") > 0))
    a, b = F.col("avg_sales_with_markdown"), F.col("avg_sales_without_markdown")
    return stats.withColumns({
        "markdown_sales_lift": r2(a - b),
        "markdown_lift_percent": pct(a, b),
    }).orderBy(F.col("markdown_lift_percent").desc(), "store_type", "size_group")


def economic_conditions(e: DataFrame, min_records: int = 1000) -> DataFrame:
    """Mean sales under each fuel, CPI and unemployment band per store type, against the
    type's mean over all its rows. Cells with fewer than ``min_records`` rows are dropped
    after the type means are taken; rows of unknown type are left out.

    The fact is aggregated once, to (type, three bands, indicators present); the cells
    and the type baseline both come from that small result, exactly, because it carries
    cent totals and counts.
    """
    typed = e.where(F.col("store_type").isNotNull())
    present = F.col("fuel_price").isNotNull() & F.col("cpi").isNotNull() \
        & F.col("unemployment").isNotNull()
    grouped = typed.groupBy(
        "store_type", fuel_group().alias("fuel_group"), cpi_group().alias("cpi_group"),
        unemployment_group().alias("unemployment_group"), present.alias("_present"),
    ).agg(F.count(F.lit(1)).alias("total_records"), *_sales_moments())
    cells = grouped.where("_present").drop("_present")
    base = grouped.groupBy("store_type").agg(
        F.sum("cents").alias("t_cents"), F.sum("n").alias("t_n"))
    kept = cells.where(F.col("total_records") >= min_records)
    joined = kept.join(base, "store_type")
    avg = r2(money_mean("cents", "n"))
    type_avg = r2(money_mean("t_cents", "t_n"))
    out = joined.select(
        "store_type", "fuel_group", "cpi_group", "unemployment_group", "total_records",
        r2(money("cents")).alias("total_sales"), avg.alias("avg_weekly_sales"),
        type_avg.alias("avg_sales_by_type"),
    )
    a, b = F.col("avg_weekly_sales"), F.col("avg_sales_by_type")
    return out.withColumns({
        "difference_from_type_avg": r2(a - b),
        "difference_percent": pct(a, b),
    }).orderBy(F.col("difference_percent").desc(), "store_type", "fuel_group", "cpi_group",
               "unemployment_group")


def holiday_lift(e: DataFrame) -> DataFrame:
    """Holiday-week against normal-week mean sales per store type and size band, ranked
    by the relative lift (dense, descending, over all kept groups)."""
    hol = F.col("is_holiday")
    grouped = e.groupBy("store_type", size_group().alias("size_group")).agg(
        F.count_if(hol).alias("holiday_records"),
        F.count_if(~hol).alias("normal_records"),
        money_sum_cents(F.when(hol, F.col(WS))).alias("h_cents"),
        F.count(F.when(hol, F.col(WS))).alias("h_n"),
        money_sum_cents(F.when(~hol, F.col(WS))).alias("n_cents"),
        F.count(F.when(~hol, F.col(WS))).alias("n_n"),
    )
    stats = grouped.select(
        "store_type", "size_group", "holiday_records", "normal_records",
        r2(money_mean("h_cents", "h_n")).alias("avg_sales_holiday"),
        r2(money_mean("n_cents", "n_n")).alias("avg_sales_normal"),
    ).where(F.col("avg_sales_holiday").isNotNull() & F.col("avg_sales_normal").isNotNull()
            & (F.col("avg_sales_normal") > 0))
    h, n = F.col("avg_sales_holiday"), F.col("avg_sales_normal")
    # At most (types x 3 size bands) rows reach this window.
    w = Window.orderBy(((h - n) / n).desc())
    return stats.select(
        "store_type", "size_group", "holiday_records", "normal_records",
        "avg_sales_holiday", "avg_sales_normal",
        r2(h - n).alias("holiday_sales_lift"), pct(h, n).alias("holiday_lift_percent"),
        F.dense_rank().over(w).alias("holiday_impact_rank"),
    ).orderBy("holiday_impact_rank", "store_type", "size_group")


# ------------------------------------------------------------------------ departments


def _store_dept_sales(e: DataFrame) -> DataFrame:
    return e.groupBy("store", "store_type", "dept").agg(money_sum_cents(WS).alias("cents"))


def leading_departments(e: DataFrame) -> DataFrame:
    """Departments that most often are a store's top-selling department (ties all count)."""
    d = _store_dept_sales(e).withColumn("d", r2(money("cents")))
    # A store has at most one row per department, so this window is bounded.
    w = Window.partitionBy("store").orderBy(F.col("d").desc_nulls_last())
    top = d.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") == 1)
    per_dept = top.groupBy("dept").agg(
        F.count("*").alias("number_of_stores"),
        F.sum(cents("d").cast("decimal(20,0)")).alias("t_cents"),
        F.count("d").alias("t_n"),
    )
    # One row per department code reaches this window.
    wr = Window.orderBy(F.col("number_of_stores").desc())
    return per_dept.select(
        "dept", "number_of_stores",
        r2(money("t_cents")).alias("total_sales_from_top_rank"),
        r2(money_mean("t_cents", "t_n")).alias("avg_sales_per_store"),
        F.dense_rank().over(wr).alias("department_rank"),
    ).orderBy(F.col("number_of_stores").desc(), F.col("total_sales_from_top_rank").desc(),
              "dept")


def department_contribution(e: DataFrame, top_n: int = 3) -> DataFrame:
    """Each store's ``top_n`` departments by sales (dense rank, ties kept) and their share
    of the store's total over all its departments."""
    d = _store_dept_sales(e).withColumn("dept_sales", r2(money("cents")))
    by_store = Window.partitionBy("store")
    total = money(F.sum(cents("dept_sales").cast("decimal(20,0)")).over(by_store))
    with_total = d.withColumn("store_total_sales", total)
    w = by_store.orderBy(F.col("dept_sales").desc_nulls_last())
    ranked = with_total.withColumn("dept_rank", F.dense_rank().over(w)) \
        .where(F.col("dept_rank") <= top_n)
    return ranked.select(
        "store", "store_type", "dept", "dept_sales", "store_total_sales",
        r2(ratio(F.col("dept_sales"), F.col("store_total_sales")) * 100)
        .alias("contribution_percent"),
        "dept_rank",
    ).orderBy("store", "dept_rank", "dept")


def department_outliers(e: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` store-departments furthest, in percent, from their department's mean
    over the stores carrying it (departments with a positive mean only); ties by store,
    then department."""
    x = _store_dept_sales(e).withColumn("store_dept_sales", r2(money("cents")))
    dept_mean = x.groupBy("dept").agg(
        F.sum(cents("store_dept_sales").cast("decimal(20,0)")).alias("b_cents"),
        F.count("store_dept_sales").alias("b_n"),
    ).select("dept", r2(money_mean("b_cents", "b_n")).alias("avg_dept_sales_all_stores")) \
        .where(F.col("avg_dept_sales_all_stores") > 0)
    joined = x.join(dept_mean, "dept")
    a, b = F.col("store_dept_sales"), F.col("avg_dept_sales_all_stores")
    gaps = joined.select(
        "store", "store_type", "dept", "store_dept_sales", "avg_dept_sales_all_stores",
        r2(a - b).alias("sales_gap"), pct(a, b).alias("gap_percent"),
    )
    return gaps.orderBy(F.abs("gap_percent").desc_nulls_last(), "store", "dept").limit(k)


# ------------------------------------------------------------------------------- time


def peak_weeks(e: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` best-selling weeks (calendar year, ISO week, holiday flag) of each
    year, ties all kept."""
    keys = ["year", "week_of_year", "is_holiday"]
    per_store = e.groupBy(*keys, "store").agg(*_sales_moments())
    weeks = per_store.groupBy(*keys).agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"),
        F.count("*").alias("total_stores"))
    stats = weeks.select(
        *keys, r2(money("cents")).alias("total_weekly_sales"),
        r2(money_mean("cents", "n")).alias("avg_weekly_sales"), "total_stores")
    w = Window.partitionBy("year").orderBy(F.col("total_weekly_sales").desc_nulls_last())
    return stats.withColumn("week_rank", F.dense_rank().over(w)) \
        .where(F.col("week_rank") <= top_n) \
        .orderBy("year", "week_rank", "week_of_year", "is_holiday")


def monthly_trend(e: DataFrame, window: int = 3) -> DataFrame:
    """Monthly sales with the mean of this and up to ``window - 1`` earlier months present
    (rows, not calendar months: it crosses year ends and does not fill gaps)."""
    monthly = e.groupBy("year", "month").agg(
        *_sales_moments(), F.count("*").alias("total_records"))
    stats = monthly.select(
        "year", "month", r2(money("cents")).alias("monthly_sales"),
        r2(money_mean("cents", "n")).alias("avg_weekly_sales"), "total_records")
    # One row per month present reaches this window.
    w = Window.orderBy("year", "month").rowsBetween(-(window - 1), 0)
    trailing = F.sum(cents("monthly_sales")).over(w)
    count = F.count("monthly_sales").over(w)
    return stats.withColumn("moving_avg_3_months", r2(money_mean(trailing, count))) \
        .orderBy("year", "month")


def sales_cube(e: DataFrame) -> DataFrame:
    """Subtotals over all eight groupings of store type, year and holiday group.

    Rolled-up keys read ``ALL_TYPES``, ``ALL_YEARS`` and ``ALL_HOLIDAY_GROUPS``; a real
    null store type stays null. The cube runs over per-store partial totals, so the fact
    table is aggregated once and the 8-way expansion only touches the small result.
    """
    hg = recode_flag("is_holiday", "Holiday Week", "Normal Week")
    per_store = e.groupBy("store_type", "year", hg.alias("holiday_group"), "store").agg(
        F.count("*").alias("rows"), *_sales_moments())
    cube = per_store.cube("store_type", "year", "holiday_group").agg(
        F.sum("rows").alias("total_records"),
        F.count_distinct("store").alias("total_stores"),
        F.sum("cents").alias("cents"), F.sum("n").alias("n"),
        F.grouping("store_type").alias("_gt"), F.grouping("year").alias("_gy"),
        F.grouping("holiday_group").alias("_gh"),
    )
    return cube.select(
        F.when(F.col("_gt") == 1, "ALL_TYPES").otherwise(F.col("store_type")).alias("store_type"),
        F.when(F.col("_gy") == 1, "ALL_YEARS").otherwise(F.col("year").cast("string"))
        .alias("sales_year"),
        F.when(F.col("_gh") == 1, "ALL_HOLIDAY_GROUPS").otherwise(F.col("holiday_group"))
        .alias("holiday_group"),
        "total_records", "total_stores",
        r2(money("cents")).alias("total_sales"),
        r2(money_mean("cents", "n")).alias("avg_weekly_sales"),
    ).orderBy("store_type", "sales_year", "holiday_group")


# ------------------------------------------------------------ store and month reports


def yearly_store_rank(e: DataFrame) -> DataFrame:
    """Stores ranked, with gaps, by mean weekly sales within each year (nulls last)."""
    per = e.groupBy("year", "store").agg(*_sales_moments())
    stats = per.select("year", "store", money_mean("cents", "n").alias("avg_sales"))
    ranked = rank_within(stats, ["year"], [("avg_sales", "desc_nulls_last")], rank="store_rank")
    return ranked.orderBy("year", "store_rank", "store")


def monthly_revenue_share(e: DataFrame) -> DataFrame:
    """Each month's share of its year's revenue, in percent to 4 places from exact sums."""
    monthly = e.where(F.col("year").isNotNull()).groupBy("year", "month") \
        .agg(money_sum_cents(WS).alias("cents"))
    # At most twelve months per year reach this window.
    year_cents = F.sum("cents").over(Window.partitionBy("year"))
    with_year = monthly.withColumn("y_cents", year_cents)
    return with_year.select(
        "year", "month", r2(money("cents")).alias("monthly_revenue"),
        r2(money("y_cents")).alias("yearly_revenue"),
        r4(ratio(money("cents"), money("y_cents")) * 100).alias("monthly_revenue_percent"),
    ).orderBy("year", "month")


def store_holiday_cube(e: DataFrame) -> DataFrame:
    """Totals by store and holiday flag with per-store, per-flag and grand totals (a
    rolled-up key is null and sorts last). Not rounded."""
    per = e.groupBy("store", "is_holiday").agg(F.count("*").alias("rows"), *_sales_moments())
    cube = per.cube("store", "is_holiday").agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"),
        F.sum("rows").alias("record_count"))
    return cube.select(
        "store", "is_holiday", money("cents").alias("total_weekly_sales"),
        money_mean("cents", "n").alias("avg_weekly_sales"), "record_count",
    ).orderBy(F.col("store").asc_nulls_last(), F.col("is_holiday").asc_nulls_last())


def store_sales_stats(e: DataFrame) -> DataFrame:
    """Total, mean and maximum weekly sales per store. Not rounded."""
    per = e.groupBy("store").agg(*_sales_moments(), F.max(WS).alias("max_weekly_sales"))
    return per.select(
        "store", money("cents").alias("total_weekly_sales"),
        money_mean("cents", "n").alias("avg_weekly_sales"), "max_weekly_sales",
    ).orderBy("store")


def store_month_rank(e: DataFrame) -> DataFrame:
    """Each store's months numbered by total sales descending (nulls last), then year and
    month, so ranks never tie. Not rounded."""
    per = e.groupBy("store", "year", "month").agg(money_sum_cents(WS).alias("cents"))
    stats = per.select("store", "year", "month", money("cents").alias("total_weekly_sales"))
    # A store has one row per month present, so this window is bounded.
    w = Window.partitionBy("store").orderBy(
        F.col("total_weekly_sales").desc_nulls_last(), "year", "month")
    return stats.withColumn("sales_rank", F.row_number().over(w)).orderBy("store", "sales_rank")


def store_totals_with_best_month(e: DataFrame) -> DataFrame:
    """Total, mean and maximum weekly sales per store, and its month of the highest total
    (the earliest of equal ones). The fact is aggregated to store and month; that small
    result is partitioned by store once, for both the ranking and the totals."""
    monthly = e.groupBy("store", "year", "month").agg(*_sales_moments(), F.max(WS).alias("top"))
    w = Window.partitionBy("store").orderBy(money("cents").desc_nulls_last(), "year", "month")
    ranked = colocate(monthly, "store").withColumn("best", F.row_number().over(w) == 1)
    per = ranked.groupBy("store").agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"), F.max("top").alias("max_weekly_sales"),
        *[F.max(F.when(F.col("best"), F.col(c))).alias(f"best_{c}") for c in ("year", "month")])
    return per.select(
        "store", money("cents").alias("total_weekly_sales"), money_mean("cents", "n").alias("avg_weekly_sales"),
        "max_weekly_sales", "best_year", "best_month").orderBy("store")


def type_holiday_stats(e: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of weekly sales by store type and holiday flag.
    Not rounded; the deviation is null with fewer than two values."""
    per = e.groupBy("store_type", "is_holiday").agg(
        *_sales_moments(), money_square_sum(WS).alias("q"))
    return per.select(
        "store_type", "is_holiday", money_mean("cents", "n").alias("avg_weekly_sales"),
        money_stddev("n", "cents", "q").alias("stddev_weekly_sales"),
    ).orderBy("store_type", "is_holiday")


def department_trend(sales: DataFrame) -> DataFrame:
    """Departments ranked by the change of their sales from year to year, over the ISO week
    numbers in which a department has sales in both years. ``sales`` are the raw lines."""
    weekly = sales.distinct().where(F.col(WS).isNotNull()).groupBy(
        "dept", F.year("week_date").alias("year"), F.weekofyear("week_date").alias("week")
    ).agg(money_sum_cents(WS).alias("cents"))
    before = weekly.select("dept", (F.col("year") + 1).alias("year"), "week", F.col("cents").alias("previous"))
    years = weekly.join(before, ["dept", "year", "week"]).groupBy("dept", "year").agg(
        F.count(F.lit(1)).alias("shared_weeks"), r2(money(F.sum("cents"))).alias("sales"),
        r2(money(F.sum("previous"))).alias("previous_sales"))
    changed = years.withColumn("sales_change", r2(F.col("sales") - F.col("previous_sales"))).withColumn(
        "change_percent", F.when(F.col("previous_sales") > 0, r2(F.col("sales_change") / F.col("previous_sales") * 100)))
    # A year has one row per department code, so this window is bounded.
    w = Window.partitionBy("year").orderBy(F.col("change_percent").desc_nulls_last())
    return changed.withColumn("trend_rank", F.dense_rank().over(w))


def store_opening_profile(sales: DataFrame) -> DataFrame:
    """First and last sales week of each store and the weeks without a line in between,
    which tells late openings from gaps in the feed. ``sales`` are the raw lines."""
    weeks = sales.select("store", "week_date").distinct()
    per = weeks.groupBy("store").agg(
        F.min("week_date").alias("first_week"), F.max("week_date").alias("last_week"),
        F.count("week_date").alias("sales_weeks"), F.collect_set("week_date").alias("seen"))
    due = F.expr("sequence(first_week, last_week, interval 7 days)")
    missing = F.coalesce(F.array_except(due, "seen"), F.array().cast("array<date>"))
    opening = weeks.agg(F.min("week_date")).scalar()
    return per.withColumn("missing_weeks", missing).select(
        "store", "first_week", "last_week", "sales_weeks", F.size("missing_weeks").cast("long").alias("missing_count"),
        "missing_weeks", (F.col("first_week") > opening).alias("opened_late"))
