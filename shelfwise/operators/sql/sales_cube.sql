WITH g AS (
    SELECT *, CASE WHEN is_holiday THEN 'Holiday Week' ELSE 'Normal Week' END AS holiday_group FROM e
), c AS (
    SELECT store_type, year, holiday_group,
           GROUPING(store_type) AS gt, GROUPING(year) AS gy, GROUPING(holiday_group) AS gh,
           COUNT(*) AS total_records, COUNT(DISTINCT store) AS total_stores,
           CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 AS total_sales,
           ROUND(CAST(CAST(CAST(CAST(SUM(_c) AS VARCHAR) AS DOUBLE) / 100 / NULLIF(COUNT(weekly_sales), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS avg_weekly_sales
    FROM g GROUP BY CUBE (store_type, year, holiday_group)
)
SELECT CASE WHEN gt = 1 THEN 'ALL_TYPES' ELSE store_type END AS store_type,
       CASE WHEN gy = 1 THEN 'ALL_YEARS' ELSE CAST(year AS VARCHAR) END AS sales_year,
       CASE WHEN gh = 1 THEN 'ALL_HOLIDAY_GROUPS' ELSE holiday_group END AS holiday_group,
       total_records, total_stores, total_sales, avg_weekly_sales
FROM c
