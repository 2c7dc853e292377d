WITH m AS (
    SELECT store_type, is_holiday, COUNT(weekly_sales) AS n,
           CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) AS s,
           CAST(CAST(CAST(SUM(CAST(_c AS HUGEINT) * _c) AS HUGEINT) * COUNT(_c) - CAST(SUM(_c) AS HUGEINT) * CAST(SUM(_c) AS HUGEINT) AS VARCHAR) AS DOUBLE) AS spread
    FROM e GROUP BY store_type, is_holiday
)
SELECT store_type, is_holiday,
       s / 100 / NULLIF(n, 0) AS avg_weekly_sales,
       CASE WHEN n >= 2 THEN sqrt(spread / (n * (n - 1))) / 100 END AS stddev_weekly_sales
FROM m
