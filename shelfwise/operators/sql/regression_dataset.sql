SELECT store, dept, store_type, store_size, is_holiday, year AS sales_year, month AS sales_month,
       week_of_year, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4,
       markdown5, cpi, unemployment, weekly_sales,
       CASE WHEN is_holiday THEN 1.0 ELSE 0.0 END::DOUBLE AS is_holiday_num
FROM e WHERE weekly_sales IS NOT NULL AND weekly_sales >= 0
