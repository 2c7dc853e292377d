WITH w AS (
    SELECT year, week_of_year, is_holiday,
           CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total_weekly_sales,
           ROUND(CAST(CAST(CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(weekly_sales), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_weekly_sales,
           COUNT(DISTINCT store) AS total_stores
    FROM e GROUP BY year, week_of_year, is_holiday
), r AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY total_weekly_sales DESC NULLS LAST) AS INTEGER) AS week_rank
    FROM w
)
SELECT * FROM r WHERE week_rank <= 3
