WITH banded AS (
    SELECT *, CASE WHEN store_size < 100000 THEN 'Small Store'
                   WHEN store_size BETWEEN 100000 AND 180000 THEN 'Medium Store'
                   ELSE 'Large Store' END AS size_group
    FROM e
), grouped AS (
    SELECT store_type, size_group,
           COUNT(*) FILTER (WHERE is_holiday) AS holiday_records,
           COUNT(*) FILTER (WHERE NOT is_holiday) AS normal_records,
           ROUND(CAST(CAST(CAST(CAST(SUM(CASE WHEN is_holiday THEN _c END) AS VARCHAR) AS DOUBLE) / 100
               / NULLIF(COUNT(CASE WHEN is_holiday THEN _c END), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_sales_holiday,
           ROUND(CAST(CAST(CAST(CAST(SUM(CASE WHEN NOT is_holiday THEN _c END) AS VARCHAR) AS DOUBLE) / 100
               / NULLIF(COUNT(CASE WHEN NOT is_holiday THEN _c END), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_sales_normal
    FROM banded GROUP BY store_type, size_group
), kept AS (
    SELECT * FROM grouped
    WHERE avg_sales_holiday IS NOT NULL AND avg_sales_normal IS NOT NULL AND avg_sales_normal > 0
)
SELECT store_type, size_group, holiday_records, normal_records, avg_sales_holiday, avg_sales_normal,
       ROUND(CAST(CAST(avg_sales_holiday - avg_sales_normal AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS holiday_sales_lift,
       ROUND(CAST(CAST((avg_sales_holiday - avg_sales_normal) / avg_sales_normal * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS holiday_lift_percent,
       CAST(DENSE_RANK() OVER (ORDER BY (avg_sales_holiday - avg_sales_normal) / avg_sales_normal DESC) AS INTEGER) AS holiday_impact_rank
FROM kept
