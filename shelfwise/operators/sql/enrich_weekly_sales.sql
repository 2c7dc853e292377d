SELECT store, week_date, is_holiday, dept, weekly_sales, temperature, fuel_price, markdown1,
       markdown2, markdown3, markdown4, markdown5, cpi, unemployment, store_type, store_size,
       year, month, week_of_year, markdown_total
FROM e
