WITH x AS (
    SELECT store, store_type, dept, CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS store_dept_sales
    FROM e GROUP BY store, store_type, dept
), b AS (
    SELECT dept,
           ROUND(CAST(CAST(CAST(CAST(SUM(CAST(ROUND(store_dept_sales * 100) AS BIGINT)) AS VARCHAR) AS DOUBLE) / 100
               / NULLIF(COUNT(store_dept_sales), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_dept_sales_all_stores
    FROM x GROUP BY dept
), gaps AS (
    SELECT x.store, x.store_type, x.dept, store_dept_sales, avg_dept_sales_all_stores,
           ROUND(CAST(CAST(store_dept_sales - avg_dept_sales_all_stores AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS sales_gap,
           ROUND(CAST(CAST((store_dept_sales - avg_dept_sales_all_stores) / avg_dept_sales_all_stores * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS gap_percent
    FROM x JOIN b ON x.dept = b.dept
    WHERE avg_dept_sales_all_stores > 0
)
SELECT * FROM gaps ORDER BY abs(gap_percent) DESC NULLS LAST, store, dept LIMIT 20
