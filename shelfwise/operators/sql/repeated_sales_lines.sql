WITH per_line AS (
    SELECT store, dept, week_date, weekly_sales, is_holiday, loaded_at, COUNT(*) AS copies
    FROM dept_sales GROUP BY store, dept, week_date, weekly_sales, is_holiday, loaded_at
)
SELECT store, SUM(copies)::BIGINT AS lines, COUNT(*) AS distinct_lines,
       (SUM(copies) - COUNT(*))::BIGINT AS repeated_copies
FROM per_line GROUP BY store
