SELECT 'stores' AS "table", COUNT(*) AS rows, CAST(3 AS INTEGER) AS columns FROM stores
UNION ALL SELECT 'weekly_context', COUNT(*), CAST(12 AS INTEGER) FROM weekly_context
UNION ALL SELECT 'dept_sales', COUNT(*), CAST(6 AS INTEGER) FROM dept_sales
UNION ALL SELECT 'unlabelled_weeks', COUNT(*), CAST(4 AS INTEGER) FROM unlabelled_weeks
