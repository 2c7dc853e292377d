"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest
from shelfwise.plans.catalog import JOBS


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def fact_exchanges(plan: str) -> int:
    """Exchanges fed by a scan of the sales lines with all six columns, directly or through
    projections, filters and joins with a broadcast table, which leave the lines where they are."""
    lines = [x for x in plan.split("\n") if not re.match(r"[\s:+*()\d-]*(Project|Filter|BroadcastHashJoin) ", x)]
    return sum("Exchange" in line and "dept_sales.parquet" in below and "loaded_at" in below
               for line, below in zip(lines, lines[1:]))


@pytest.mark.parametrize("name", ["store_volatility", "promo_dependency", "peak_weeks",
                                  "leading_departments"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    plan = executed(JOBS[name](spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_no_python_functions_in_any_report(spark, sf001):
    for name in ("store_segments", "yearly_store_rank", "forest_feature_vectors", "store_features"):
        plan = executed(JOBS[name](spark, sf001))
        assert "Python" not in plan, name
