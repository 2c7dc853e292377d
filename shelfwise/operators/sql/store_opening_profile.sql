WITH stores_seen AS (
    SELECT store, min(week_date) AS first_week, max(week_date) AS last_week,
           count(DISTINCT week_date) AS sales_weeks, list(DISTINCT week_date) AS seen
    FROM dept_sales GROUP BY store
), gaps AS (
    SELECT *, list_filter(
        [CAST(first_week + CAST(7 * i AS INT) AS DATE) FOR i IN range(0, (last_week - first_week) // 7 + 1)],
        lambda d: d < last_week AND NOT list_contains(seen, d)) AS missing_weeks
    FROM stores_seen
)
SELECT store, first_week, last_week, sales_weeks, len(missing_weeks) AS missing_count, missing_weeks,
       first_week > (SELECT min(week_date) FROM dept_sales) AS opened_late
FROM gaps
