WITH lines AS (
    SELECT DISTINCT store, dept, week_date, weekly_sales, is_holiday, loaded_at FROM dept_sales
)
SELECT store, dept, week_date, weekly_sales, is_holiday, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
       CASE WHEN weekly_sales IS NULL THEN 'null_sales' ELSE 'unknown_store' END AS reason
FROM lines l
WHERE weekly_sales IS NULL OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.store = l.store)
