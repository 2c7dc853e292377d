from datetime import date, timedelta

from shelfwise.operators import business
from tests.conftest import enriched_rows

FRI = date(2022, 3, 4)


def weeks(n):
    return [FRI + timedelta(weeks=i) for i in range(n)]


def test_quartiles_give_earlier_buckets_the_remainder(spark):
    rows = [{"store": s, "weekly_sales": 100.0 * s, "store_size": 200000 + s} for s in range(1, 7)]
    out = business.store_segments(enriched_rows(spark, rows), top_n=0)
    kept = {r.store: r.sales_quartile_in_type for r in out.collect()}
    assert kept == {6: 1, 5: 1}


def test_zero_size_has_no_sales_per_size(spark):
    out = business.store_segments(enriched_rows(spark, [{"store": 1, "store_size": 0}]))
    assert out.first().sales_per_size is None


def test_volatility_needs_thirty_weeks(spark):
    rows = [{"store": 1, "week_date": d, "weekly_sales": 10.0 + i} for i, d in enumerate(weeks(29))]
    rows += [{"store": 2, "week_date": d, "weekly_sales": 10.0 + i} for i, d in enumerate(weeks(30))]
    out = business.store_volatility(enriched_rows(spark, rows)).collect()
    assert [r.store for r in out] == [2] and out[0].total_weeks == 30


def test_markdown_arms(spark):
    rows = [{"weekly_sales": 150.0, "markdown_total": 5.0}, {"weekly_sales": 100.0},
            {"weekly_sales": 999.0, "markdown_total": -1.0}]
    r = business.markdown_lift(enriched_rows(spark, rows)).first()
    assert (r.total_records, r.records_with_markdown, r.records_without_markdown) == (3, 1, 1)
    assert (r.markdown_sales_lift, r.markdown_lift_percent) == (50.0, 50.0)


def test_economic_cells_below_support_still_feed_the_type_mean(spark):
    rows = [{"fuel_price": 2.0, "weekly_sales": 10.0}] * 999 + [{"fuel_price": 3.5, "weekly_sales": 20.0}] * 1000
    out = business.economic_conditions(enriched_rows(spark, rows)).collect()
    assert len(out) == 1 and out[0].fuel_group == "Medium Fuel Price"
    assert out[0].avg_sales_by_type == round((999 * 10 + 20000) / 1999, 2)


def test_store_without_sales_is_not_ranked_for_promotions(spark):
    rows = [{"store": 1, "weekly_sales": 0.0, "markdown_total": 3.0},
            {"store": 2, "weekly_sales": 10.0, "markdown_total": 3.0}]
    assert [r.store for r in business.promo_dependency(enriched_rows(spark, rows)).collect()] == [2]


def test_department_ties(spark):
    rows = [{"dept": d, "weekly_sales": v} for d, v in [(1, 50.0), (2, 50.0), (3, 30.0), (4, 20.0), (5, 10.0)]]
    e = enriched_rows(spark, rows)
    contrib = business.department_contribution(e).collect()
    assert [r.dept_rank for r in contrib] == [1, 1, 2, 3]
    assert {r.store_total_sales for r in contrib} == {160.0}
    lead = business.leading_departments(e).collect()
    assert sorted(r.dept for r in lead) == [1, 2]


def test_group_without_holidays_is_dropped(spark):
    rows = [{"store_type": "A", "is_holiday": True, "weekly_sales": 120.0},
            {"store_type": "A", "weekly_sales": 100.0}, {"store_type": "B", "weekly_sales": 90.0}]
    out = business.holiday_lift(enriched_rows(spark, rows)).collect()
    assert [(r.store_type, r.holiday_lift_percent, r.holiday_impact_rank) for r in out] == [("A", 20.0, 1)]


def test_outlier_gaps(spark):
    rows = [{"store": 1, "dept": 7, "weekly_sales": 100.0}, {"store": 2, "dept": 7, "weekly_sales": 300.0}]
    out = business.department_outliers(enriched_rows(spark, rows)).collect()
    assert [(r.store, r.avg_dept_sales_all_stores, r.gap_percent) for r in out] == [(1, 200.0, -50.0), (2, 200.0, 50.0)]


def test_moving_average_runs_over_rows(spark):
    rows = [{"week_date": date(2021, 11, 5), "weekly_sales": 10.0},
            {"week_date": date(2021, 12, 3), "weekly_sales": 20.0},
            {"week_date": date(2022, 1, 7), "weekly_sales": 60.0},
            {"week_date": date(2022, 3, 4), "weekly_sales": 100.0}]
    out = business.monthly_trend(enriched_rows(spark, rows)).collect()
    assert [r.moving_avg_3_months for r in out] == [10.0, 15.0, 30.0, 60.0]


def test_cube_keeps_a_real_null_type_apart(spark):
    rows = [{"store_type": None, "weekly_sales": 5.0}, {"store_type": "A", "weekly_sales": 7.0}]
    out = business.sales_cube(enriched_rows(spark, rows)).collect()
    keys = {(r.store_type, r.sales_year, r.holiday_group): r for r in out}
    assert keys[(None, "2022", "Normal Week")].total_sales == 5.0
    assert keys[("ALL_TYPES", "ALL_YEARS", "ALL_HOLIDAY_GROUPS")].total_records == 2


def test_rank_with_gaps(spark):
    rows = [{"store": s, "weekly_sales": v} for s, v in [(1, 9.0), (2, 9.0), (3, 5.0)]]
    out = business.yearly_store_rank(enriched_rows(spark, rows)).collect()
    assert [(r.store, r.store_rank) for r in out] == [(1, 1), (2, 1), (3, 3)]


def test_month_ranks_never_tie(spark):
    rows = [{"week_date": date(2022, m, 4), "weekly_sales": 10.0} for m in (1, 2, 3)]
    out = business.store_month_rank(enriched_rows(spark, rows)).collect()
    assert [(r.month, r.sales_rank) for r in out] == [(1, 1), (2, 2), (3, 3)]


def test_shares_add_up(spark):
    rows = [{"week_date": date(2022, m, 4), "weekly_sales": 10.0 * m} for m in range(1, 13)]
    out = business.monthly_revenue_share(enriched_rows(spark, rows)).collect()
    assert abs(sum(r.monthly_revenue_percent for r in out) - 100) < 1e-3


def test_cube_grand_total_equals_table(spark):
    rows = [{"store": s, "is_holiday": h, "weekly_sales": 1.5 * s} for s in (1, 2) for h in (True, False)]
    out = business.store_holiday_cube(enriched_rows(spark, rows)).collect()
    grand = [r for r in out if r.store is None and r.is_holiday is None][0]
    assert grand.record_count == 4 and grand.total_weekly_sales == 9.0


def test_stddev_needs_two_values(spark):
    rows = [{"store_type": "A", "weekly_sales": 3.0}, {"store_type": "B", "weekly_sales": 1.0},
            {"store_type": "B", "weekly_sales": 3.0}]
    out = {r.store_type: r for r in business.type_holiday_stats(enriched_rows(spark, rows)).collect()}
    assert out["A"].stddev_weekly_sales is None
    assert abs(out["B"].stddev_weekly_sales - 2 ** 0.5) < 1e-12


def test_quartiles_of_small_types(spark):
    rows = [{"store": s, "store_type": "B", "weekly_sales": 10.0 * s} for s in range(1, 4)]
    rows += [{"store": s, "store_type": "C", "weekly_sales": 10.0 * s} for s in range(11, 16)]
    out = business.store_segments(enriched_rows(spark, rows), top_n=0).collect()
    assert sorted((r.store_type, r.store, r.sales_quartile_in_type) for r in out) == [
        ("B", 3, 1), ("C", 14, 1), ("C", 15, 1)]
