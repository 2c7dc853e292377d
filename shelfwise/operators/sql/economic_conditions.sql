WITH cells AS (
    SELECT store_type,
           CASE WHEN fuel_price < 3 THEN 'Low Fuel Price' WHEN fuel_price <= 3.7 THEN 'Medium Fuel Price' ELSE 'High Fuel Price' END AS fuel_group,
           CASE WHEN cpi < 150 THEN 'Low CPI' WHEN cpi <= 220 THEN 'Medium CPI' ELSE 'High CPI' END AS cpi_group,
           CASE WHEN unemployment < 6 THEN 'Low Unemployment' WHEN unemployment <= 9 THEN 'Medium Unemployment' ELSE 'High Unemployment' END AS unemployment_group,
           COUNT(*) AS total_records, COUNT(weekly_sales) AS priced, SUM(_c) AS cents
    FROM e WHERE store_type IS NOT NULL GROUP BY ALL
), dollars AS (
    SELECT *, CAST(CAST(cents AS VARCHAR) AS DOUBLE) / 100 AS total_sales,
           CAST(CAST(SUM(cents) OVER same_type AS VARCHAR) AS DOUBLE) / 100 / NULLIF(SUM(priced) OVER same_type, 0) AS type_mean
    FROM cells WINDOW same_type AS (PARTITION BY store_type)
), means AS (
    SELECT *, ROUND(CAST(CAST(total_sales / NULLIF(priced, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_weekly_sales,
           ROUND(CAST(CAST(type_mean AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_sales_by_type
    FROM dollars
)
SELECT store_type, fuel_group, cpi_group, unemployment_group, total_records, total_sales, avg_weekly_sales, avg_sales_by_type,
       ROUND(CAST(CAST(avg_weekly_sales - avg_sales_by_type AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS difference_from_type_avg,
       ROUND(CAST(CAST((avg_weekly_sales - avg_sales_by_type) / NULLIF(avg_sales_by_type, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS difference_percent
FROM means WHERE total_records >= 1000
