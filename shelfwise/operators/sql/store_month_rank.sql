WITH m AS (
    SELECT store, year, month, CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total_weekly_sales
    FROM e GROUP BY store, year, month
)
SELECT store, year, month, total_weekly_sales,
       CAST(ROW_NUMBER() OVER (PARTITION BY store ORDER BY total_weekly_sales DESC NULLS LAST, year, month) AS INTEGER) AS sales_rank
FROM m
