SELECT 'stores' AS name, COUNT(*) AS rows, CAST(3 AS INTEGER) AS columns, 'dimension' AS role FROM stores
UNION ALL SELECT 'weekly_context', COUNT(*), CAST(12 AS INTEGER), 'context' FROM weekly_context
UNION ALL SELECT 'dept_sales', COUNT(*), CAST(6 AS INTEGER), 'fact' FROM dept_sales
UNION ALL SELECT 'unlabelled_weeks', COUNT(*), CAST(4 AS INTEGER), 'unlabelled' FROM unlabelled_weeks
UNION ALL SELECT 'enriched', COUNT(*), CAST(20 AS INTEGER), 'enriched' FROM e
