WITH banded AS (
    SELECT *, CAST(ROUND(markdown_total * 100) AS BIGINT) AS _m,
           CASE WHEN store_size < 100000 THEN 'Small Store'
                WHEN store_size BETWEEN 100000 AND 180000 THEN 'Medium Store'
                ELSE 'Large Store' END AS size_group
    FROM e
), grouped AS (
    SELECT store_type, size_group, COUNT(*) AS total_records,
           COUNT(*) FILTER (WHERE markdown_total > 0) AS records_with_markdown,
           COUNT(*) FILTER (WHERE markdown_total = 0) AS records_without_markdown,
           CAST(CAST(SUM(CASE WHEN markdown_total > 0 THEN _m END) AS VARCHAR) AS DOUBLE) / 100
               / NULLIF(COUNT(CASE WHEN markdown_total > 0 THEN _m END), 0) AS m_mean,
           CAST(CAST(SUM(CASE WHEN markdown_total > 0 THEN _c END) AS VARCHAR) AS DOUBLE) / 100
               / NULLIF(COUNT(CASE WHEN markdown_total > 0 THEN _c END), 0) AS with_mean,
           CAST(CAST(SUM(CASE WHEN markdown_total = 0 THEN _c END) AS VARCHAR) AS DOUBLE) / 100
               / NULLIF(COUNT(CASE WHEN markdown_total = 0 THEN _c END), 0) AS without_mean
    FROM banded GROUP BY store_type, size_group
), stats AS (
    SELECT store_type, size_group, total_records, records_with_markdown, records_without_markdown,
           ROUND(CAST(CAST(m_mean AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_markdown_when_used,
           ROUND(CAST(CAST(with_mean AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_sales_with_markdown,
           ROUND(CAST(CAST(without_mean AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_sales_without_markdown
    FROM grouped
)
SELECT *,
       ROUND(CAST(CAST(avg_sales_with_markdown - avg_sales_without_markdown AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS markdown_sales_lift,
       ROUND(CAST(CAST((avg_sales_with_markdown - avg_sales_without_markdown) / avg_sales_without_markdown * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS markdown_lift_percent
FROM stats
WHERE avg_sales_with_markdown IS NOT NULL AND avg_sales_without_markdown IS NOT NULL
  AND avg_sales_without_markdown > 0
