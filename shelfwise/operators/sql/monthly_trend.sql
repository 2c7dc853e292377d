WITH m AS (
    SELECT year, month, CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS monthly_sales,
           ROUND(CAST(CAST(CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(weekly_sales), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_weekly_sales,
           COUNT(*) AS total_records
    FROM e GROUP BY year, month
)
SELECT year, month, monthly_sales, avg_weekly_sales, total_records,
       ROUND(CAST(CAST(
           CAST(SUM(CAST(ROUND(monthly_sales * 100) AS BIGINT)) OVER w AS DOUBLE) / 100
           / NULLIF(COUNT(monthly_sales) OVER w, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS moving_avg_3_months
FROM m
WINDOW w AS (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
