SELECT 'stores' AS "table", CAST(1 AS INTEGER) AS position, 'store' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store IS NULL) AS nulls FROM stores
UNION ALL
SELECT 'stores' AS "table", CAST(2 AS INTEGER) AS position, 'store_type' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_type IS NULL) AS nulls FROM stores
UNION ALL
SELECT 'stores' AS "table", CAST(3 AS INTEGER) AS position, 'store_size' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_size IS NULL) AS nulls FROM stores
UNION ALL
SELECT 'weekly_context' AS "table", CAST(1 AS INTEGER) AS position, 'store' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(2 AS INTEGER) AS position, 'week_date' AS column_name, 'date' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE week_date IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(3 AS INTEGER) AS position, 'is_holiday' AS column_name, 'boolean' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_holiday IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(4 AS INTEGER) AS position, 'temperature' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE temperature IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(5 AS INTEGER) AS position, 'fuel_price' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE fuel_price IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(6 AS INTEGER) AS position, 'markdown1' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE markdown1 IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(7 AS INTEGER) AS position, 'markdown2' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE markdown2 IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(8 AS INTEGER) AS position, 'markdown3' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE markdown3 IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(9 AS INTEGER) AS position, 'markdown4' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE markdown4 IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(10 AS INTEGER) AS position, 'markdown5' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE markdown5 IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(11 AS INTEGER) AS position, 'cpi' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE cpi IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'weekly_context' AS "table", CAST(12 AS INTEGER) AS position, 'unemployment' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE unemployment IS NULL) AS nulls FROM weekly_context
UNION ALL
SELECT 'dept_sales' AS "table", CAST(1 AS INTEGER) AS position, 'store' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store IS NULL) AS nulls FROM dept_sales
UNION ALL
SELECT 'dept_sales' AS "table", CAST(2 AS INTEGER) AS position, 'dept' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE dept IS NULL) AS nulls FROM dept_sales
UNION ALL
SELECT 'dept_sales' AS "table", CAST(3 AS INTEGER) AS position, 'week_date' AS column_name, 'date' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE week_date IS NULL) AS nulls FROM dept_sales
UNION ALL
SELECT 'dept_sales' AS "table", CAST(4 AS INTEGER) AS position, 'weekly_sales' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE weekly_sales IS NULL) AS nulls FROM dept_sales
UNION ALL
SELECT 'dept_sales' AS "table", CAST(5 AS INTEGER) AS position, 'is_holiday' AS column_name, 'boolean' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_holiday IS NULL) AS nulls FROM dept_sales
UNION ALL
SELECT 'dept_sales' AS "table", CAST(6 AS INTEGER) AS position, 'loaded_at' AS column_name, 'timestamp' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE loaded_at IS NULL) AS nulls FROM dept_sales
UNION ALL
SELECT 'unlabelled_weeks' AS "table", CAST(1 AS INTEGER) AS position, 'store' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store IS NULL) AS nulls FROM unlabelled_weeks
UNION ALL
SELECT 'unlabelled_weeks' AS "table", CAST(2 AS INTEGER) AS position, 'dept' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE dept IS NULL) AS nulls FROM unlabelled_weeks
UNION ALL
SELECT 'unlabelled_weeks' AS "table", CAST(3 AS INTEGER) AS position, 'week_date' AS column_name, 'date' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE week_date IS NULL) AS nulls FROM unlabelled_weeks
UNION ALL
SELECT 'unlabelled_weeks' AS "table", CAST(4 AS INTEGER) AS position, 'is_holiday' AS column_name, 'boolean' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_holiday IS NULL) AS nulls FROM unlabelled_weeks
