WITH d AS (
    SELECT store, dept, CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS d
    FROM e GROUP BY store, dept
), top AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY store ORDER BY d DESC NULLS LAST) AS r FROM d
), per_dept AS (
    SELECT dept, COUNT(*) AS number_of_stores,
           CAST(CAST(SUM(CAST(ROUND(d * 100) AS BIGINT)) AS VARCHAR) AS DOUBLE) / 100 AS total_sales_from_top_rank,
           ROUND(CAST(CAST(CAST(CAST(SUM(CAST(ROUND(d * 100) AS BIGINT)) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(d), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_sales_per_store
    FROM top WHERE r = 1 GROUP BY dept
)
SELECT dept, number_of_stores, total_sales_from_top_rank, avg_sales_per_store,
       CAST(DENSE_RANK() OVER (ORDER BY number_of_stores DESC) AS INTEGER) AS department_rank
FROM per_dept
