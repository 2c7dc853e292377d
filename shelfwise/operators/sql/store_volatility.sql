WITH weekly AS (
    SELECT store, store_type, year, week_of_year, SUM(_c) AS c
    FROM e GROUP BY store, store_type, year, week_of_year
), per_store AS (
    SELECT store, store_type, COUNT(*) AS total_weeks, COUNT(c) AS n,
           CAST(CAST(SUM(c) AS VARCHAR) AS DOUBLE) AS s,
           CAST(CAST(CAST(SUM(c * c) AS HUGEINT) * COUNT(c) - CAST(SUM(c) AS HUGEINT) * CAST(SUM(c) AS HUGEINT) AS VARCHAR) AS DOUBLE) AS spread
    FROM weekly GROUP BY store, store_type
    HAVING COUNT(*) >= 30
), moments AS (
    SELECT store, store_type, total_weeks,
           s / 100 / NULLIF(n, 0) AS mean,
           CASE WHEN n >= 2 THEN sqrt(spread / (n * (n - 1))) / 100 END AS sd
    FROM per_store
), stats AS (
    SELECT store, store_type, total_weeks,
           ROUND(CAST(CAST(mean AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_store_week_sales,
           ROUND(CAST(CAST(sd AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS std_store_week_sales,
           ROUND(CAST(CAST(sd / NULLIF(mean, 0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS coefficient_variation
    FROM moments
), ranked AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY store_type ORDER BY coefficient_variation DESC NULLS LAST) AS INTEGER) AS volatility_rank
    FROM stats
)
SELECT store, store_type, avg_store_week_sales, std_store_week_sales, coefficient_variation,
       total_weeks, volatility_rank
FROM ranked WHERE volatility_rank <= 5
