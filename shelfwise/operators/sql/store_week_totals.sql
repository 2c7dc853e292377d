SELECT store, week_date, store_type,
       CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS week_sales,
       COUNT(*) AS lines, COUNT(DISTINCT dept) AS departments
FROM e GROUP BY store, week_date, store_type
