SELECT 'store' AS column_name, COUNT(*) FILTER (WHERE store IS NULL) AS nulls FROM e
UNION ALL
SELECT 'week_date' AS column_name, COUNT(*) FILTER (WHERE week_date IS NULL) AS nulls FROM e
UNION ALL
SELECT 'is_holiday' AS column_name, COUNT(*) FILTER (WHERE is_holiday IS NULL) AS nulls FROM e
UNION ALL
SELECT 'dept' AS column_name, COUNT(*) FILTER (WHERE dept IS NULL) AS nulls FROM e
UNION ALL
SELECT 'weekly_sales' AS column_name, COUNT(*) FILTER (WHERE weekly_sales IS NULL) AS nulls FROM e
UNION ALL
SELECT 'temperature' AS column_name, COUNT(*) FILTER (WHERE temperature IS NULL) AS nulls FROM e
UNION ALL
SELECT 'fuel_price' AS column_name, COUNT(*) FILTER (WHERE fuel_price IS NULL) AS nulls FROM e
UNION ALL
SELECT 'markdown1' AS column_name, COUNT(*) FILTER (WHERE markdown1 IS NULL) AS nulls FROM e
UNION ALL
SELECT 'markdown2' AS column_name, COUNT(*) FILTER (WHERE markdown2 IS NULL) AS nulls FROM e
UNION ALL
SELECT 'markdown3' AS column_name, COUNT(*) FILTER (WHERE markdown3 IS NULL) AS nulls FROM e
UNION ALL
SELECT 'markdown4' AS column_name, COUNT(*) FILTER (WHERE markdown4 IS NULL) AS nulls FROM e
UNION ALL
SELECT 'markdown5' AS column_name, COUNT(*) FILTER (WHERE markdown5 IS NULL) AS nulls FROM e
UNION ALL
SELECT 'cpi' AS column_name, COUNT(*) FILTER (WHERE cpi IS NULL) AS nulls FROM e
UNION ALL
SELECT 'unemployment' AS column_name, COUNT(*) FILTER (WHERE unemployment IS NULL) AS nulls FROM e
UNION ALL
SELECT 'store_type' AS column_name, COUNT(*) FILTER (WHERE store_type IS NULL) AS nulls FROM e
UNION ALL
SELECT 'store_size' AS column_name, COUNT(*) FILTER (WHERE store_size IS NULL) AS nulls FROM e
UNION ALL
SELECT 'year' AS column_name, COUNT(*) FILTER (WHERE year IS NULL) AS nulls FROM e
UNION ALL
SELECT 'month' AS column_name, COUNT(*) FILTER (WHERE month IS NULL) AS nulls FROM e
UNION ALL
SELECT 'week_of_year' AS column_name, COUNT(*) FILTER (WHERE week_of_year IS NULL) AS nulls FROM e
UNION ALL
SELECT 'markdown_total' AS column_name, COUNT(*) FILTER (WHERE markdown_total IS NULL) AS nulls FROM e
