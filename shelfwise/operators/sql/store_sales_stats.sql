SELECT store,
       CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total_weekly_sales,
       CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(weekly_sales), 0) AS avg_weekly_sales,
       MAX(weekly_sales) AS max_weekly_sales
FROM e GROUP BY store
