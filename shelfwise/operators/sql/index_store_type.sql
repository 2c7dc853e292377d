WITH reg AS (
    SELECT store_type FROM e WHERE weekly_sales IS NOT NULL AND weekly_sales >= 0
), counts AS (
    SELECT store_type, COUNT(*) AS rows FROM reg GROUP BY store_type
), indexed AS (
    SELECT store_type, rows,
           CAST(ROW_NUMBER() OVER (ORDER BY store_type IS NULL, rows DESC, store_type) - 1 AS INTEGER) AS type_index,
           COUNT(store_type) OVER () AS labels
    FROM counts
)
SELECT store_type, rows, type_index,
       list_transform(range(labels), lambda i: CASE WHEN i = type_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS type_vector
FROM indexed
