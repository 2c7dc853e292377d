WITH lines AS (
    SELECT DISTINCT store, dept, week_date, weekly_sales, is_holiday, loaded_at FROM dept_sales
), ctx AS (
    SELECT DISTINCT store, week_date, is_holiday AS context_flag FROM weekly_context
)
SELECT l.store, l.week_date, l.is_holiday AS sales_flag, c.context_flag, COUNT(*) AS lines
FROM lines l JOIN ctx c ON l.store = c.store AND l.week_date = c.week_date
WHERE l.is_holiday <> c.context_flag
GROUP BY l.store, l.week_date, l.is_holiday, c.context_flag
