from datetime import date

from pyspark.sql import functions as F

from shelfwise.functions.exprs import band, markdown_total, money_square_sum, money_stddev, money_sum_cents, pct, r2, size_group
from shelfwise.operators.enrich import add_calendar


def test_size_bands_include_both_edges_and_null_is_large(spark):
    df = spark.createDataFrame([(99999,), (100000,), (180000,), (180001,), (None,)], "s int")
    got = [r[0] for r in df.select(size_group("s")).collect()]
    assert got == ["Small Store", "Medium Store", "Medium Store", "Large Store", "Large Store"]


def test_band_labels(spark):
    df = spark.createDataFrame([(2.99,), (3.0,), (3.7,), (3.71,)], "x double")
    got = [r[0] for r in df.select(band("x", 3, 3.7, ("L", "M", "H"))).collect()]
    assert got == ["L", "M", "M", "H"]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [1.01, -2.68, 0.13]


def test_pct_of_zero_base_is_null(spark):
    df = spark.createDataFrame([(150.0, 100.0), (1.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [50.0, None]


def test_markdown_total_treats_missing_as_zero(spark):
    df = spark.createDataFrame([(10.0, None, 2.5, None, None)],
                               "markdown1 double, markdown2 double, markdown3 double, "
                               "markdown4 double, markdown5 double")
    assert df.select(markdown_total()).first()[0] == 12.5


def test_calendar_year_pairs_with_iso_week(spark):
    df = spark.createDataFrame([(date(2021, 1, 1),), (date(1999, 1, 1),)], "week_date date")
    rows = add_calendar(df).select("year", "month", "week_of_year").collect()
    assert [tuple(r) for r in rows] == [(2021, 1, 53), (1999, 1, 53)]


def test_exact_cent_sums_do_not_depend_on_partitioning(spark):
    from shelfwise.functions.exprs import money, money_sum_cents
    values = [0.1, 0.2, 0.3, 1e6 + 0.07, -0.05] * 200
    df = spark.createDataFrame([(v,) for v in values], "x double")
    one = df.coalesce(1).agg(money(money_sum_cents("x"))).first()[0]
    many = df.repartition(7).agg(money(money_sum_cents("x"))).first()[0]
    assert one == many == round(sum(round(v * 100) for v in values) / 100, 2)


def test_equal_amounts_have_no_deviation(spark):
    rows = spark.createDataFrame([(12_345_678.91,)] * 143, "x double")
    sums = rows.agg(F.count("x").alias("n"), money_sum_cents("x").alias("s"), money_square_sum("x").alias("q"))
    assert sums.select(money_stddev("n", "s", "q")).first()[0] == 0.0
    huge = spark.createDataFrame([(2, "9" * 30, "9" * 38)], "n long, s string, q string").selectExpr(
        "n", "cast(s as decimal(38,0)) s", "cast(q as decimal(38,0)) q")
    assert huge.select(money_stddev("n", "s", "q")).first()[0] is not None
