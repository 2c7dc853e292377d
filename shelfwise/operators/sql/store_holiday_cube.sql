SELECT store, is_holiday,
       CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total_weekly_sales,
       CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(weekly_sales), 0) AS avg_weekly_sales,
       COUNT(*) AS record_count
FROM e GROUP BY CUBE (store, is_holiday)
