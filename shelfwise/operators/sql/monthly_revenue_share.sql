WITH m AS (
    SELECT year, month, SUM(_c) AS c FROM e WHERE year IS NOT NULL GROUP BY year, month
), y AS (
    SELECT *, SUM(c) OVER (PARTITION BY year) AS yc FROM m
)
SELECT year, month,
       CAST(CAST(c AS VARCHAR) AS DOUBLE) / 100 AS monthly_revenue,
       CAST(CAST(yc AS VARCHAR) AS DOUBLE) / 100 AS yearly_revenue,
       ROUND(CAST(CAST((CAST(CAST(c AS VARCHAR) AS DOUBLE) / 100) / NULLIF(CAST(CAST(yc AS VARCHAR) AS DOUBLE) / 100, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS monthly_revenue_percent
FROM y
