WITH weekly AS (
    SELECT dept, year(week_date) AS y, week(week_date) AS w,
           sum(CAST(round(weekly_sales * 100) AS DECIMAL(20, 0))) AS c
    FROM (SELECT DISTINCT * FROM dept_sales) WHERE weekly_sales IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT a.dept, a.y, count(*) AS shared_weeks,
           round(CAST(sum(a.c) AS DOUBLE) / 100, 2) AS sales, round(CAST(sum(b.c) AS DOUBLE) / 100, 2) AS previous_sales
    FROM weekly a JOIN weekly b ON a.dept = b.dept AND a.w = b.w AND a.y = b.y + 1
    GROUP BY ALL
), changes AS (
    SELECT *, round(sales - previous_sales, 2) AS sales_change,
           CASE WHEN previous_sales > 0
                THEN round(round(sales - previous_sales, 2) / previous_sales * 100, 2) END AS change_percent
    FROM years
)
SELECT dept, CAST(y AS INT) AS year, shared_weeks, sales, previous_sales, sales_change, change_percent,
       CAST(dense_rank() OVER (PARTITION BY y ORDER BY change_percent DESC NULLS LAST) AS INT) AS trend_rank
FROM changes
