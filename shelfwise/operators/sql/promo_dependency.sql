WITH per_store AS (
    SELECT store, store_type,
           CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total_sales,
           COALESCE(CAST(CAST(SUM(CASE WHEN markdown_total > 0 THEN _c END) AS VARCHAR) AS DOUBLE) / 100, 0.0) AS promo_sales,
           COUNT(*) AS rows_all,
           COUNT(*) FILTER (WHERE markdown_total > 0) AS promo_rows
    FROM e GROUP BY store, store_type
), kept AS (
    SELECT * FROM per_store WHERE total_sales > 0
), ranked AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY store_type ORDER BY promo_sales / total_sales DESC NULLS LAST) AS INTEGER) AS promo_dependency_rank
    FROM kept
)
SELECT store, store_type, total_sales, promo_sales,
       ROUND(CAST(CAST(promo_sales / total_sales * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS promo_sales_ratio,
       ROUND(CAST(CAST(promo_rows / rows_all * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS promo_record_ratio,
       promo_dependency_rank
FROM ranked WHERE promo_dependency_rank <= 5
