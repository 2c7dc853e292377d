WITH d AS (
    SELECT store, store_type, dept, CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS dept_sales
    FROM e GROUP BY store, store_type, dept
), t AS (
    SELECT *,
           CAST(CAST(SUM(CAST(ROUND(dept_sales * 100) AS BIGINT)) OVER (PARTITION BY store) AS VARCHAR) AS DOUBLE) / 100 AS store_total_sales,
           CAST(DENSE_RANK() OVER (PARTITION BY store ORDER BY dept_sales DESC NULLS LAST) AS INTEGER) AS dept_rank
    FROM d
)
SELECT store, store_type, dept, dept_sales, store_total_sales,
       ROUND(CAST(CAST(dept_sales / NULLIF(store_total_sales, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS contribution_percent,
       dept_rank
FROM t WHERE dept_rank <= 3
