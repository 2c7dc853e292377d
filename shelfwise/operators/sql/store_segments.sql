WITH per_store AS (
    SELECT store, store_type, store_size, COUNT(DISTINCT dept) AS total_departments,
           CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total,
           COUNT(weekly_sales) AS n
    FROM e GROUP BY store, store_type, store_size
), stats AS (
    SELECT store, store_type, store_size, total_departments, total AS total_sales,
           ROUND(CAST(CAST(total / NULLIF(n, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_weekly_sales,
           ROUND(CAST(CAST(total / NULLIF(store_size, 0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sales_per_size
    FROM per_store
), ranked AS (
    SELECT *,
           CAST(NTILE(4) OVER (PARTITION BY store_type ORDER BY total_sales DESC NULLS LAST, store ASC) AS INTEGER) AS sales_quartile_in_type,
           CAST(DENSE_RANK() OVER (PARTITION BY store_type ORDER BY sales_per_size DESC NULLS LAST) AS INTEGER) AS efficiency_rank_in_type
    FROM stats
)
SELECT store, store_type,
       CASE WHEN store_size < 100000 THEN 'Small Store'
            WHEN store_size BETWEEN 100000 AND 180000 THEN 'Medium Store'
            ELSE 'Large Store' END AS size_group,
       store_size, total_departments, total_sales, avg_weekly_sales, sales_per_size,
       sales_quartile_in_type, efficiency_rank_in_type
FROM ranked
WHERE sales_quartile_in_type = 1 OR efficiency_rank_in_type <= 5
