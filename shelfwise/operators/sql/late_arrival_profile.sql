WITH lines AS (
    SELECT DISTINCT store, dept, week_date, weekly_sales, is_holiday, loaded_at FROM dept_sales
), delays AS (
    SELECT week_date,
           (epoch_us(loaded_at) - date_diff('day', DATE '1970-01-01', week_date) * 86400000000) / 86400000000 AS delay
    FROM lines
)
SELECT week_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE delay > 7.0) AS late_lines,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE delay > 7.0) / COUNT(*) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS late_percent,
       ROUND(CAST(CAST(MAX(delay) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS max_delay_days
FROM delays GROUP BY week_date
