SELECT store, week_date, CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS week_sales,
       COUNT(*) AS lines
FROM e GROUP BY store, week_date
