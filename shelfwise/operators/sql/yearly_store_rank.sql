WITH a AS (
    SELECT year, store,
           CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(weekly_sales), 0) AS avg_sales
    FROM e GROUP BY year, store
)
SELECT year, store, avg_sales,
       CAST(RANK() OVER (PARTITION BY year ORDER BY avg_sales DESC NULLS LAST) AS INTEGER) AS store_rank
FROM a
