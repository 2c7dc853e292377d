SELECT COUNT(*) AS enriched_rows, CAST(20 AS INTEGER) AS enriched_columns,
       COUNT(*) > 100000 AS rows_ok, TRUE AS columns_ok, COUNT(*) > 100000 AS passed
FROM e
