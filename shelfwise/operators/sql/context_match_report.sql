WITH lines AS (
    SELECT DISTINCT store, dept, week_date, weekly_sales, is_holiday, loaded_at FROM dept_sales
), keys AS (
    SELECT DISTINCT store, week_date, is_holiday FROM weekly_context
), flagged AS (
    SELECT l.store, k.store IS NULL AS unmatched
    FROM lines l LEFT JOIN keys k
      ON l.store = k.store AND l.week_date = k.week_date AND l.is_holiday = k.is_holiday
)
SELECT store, COUNT(*) AS lines, COUNT(*) FILTER (WHERE unmatched) AS unmatched_lines,
       ROUND(CAST(CAST(COUNT(*) FILTER (WHERE unmatched) / COUNT(*) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS unmatched_percent
FROM flagged GROUP BY store
