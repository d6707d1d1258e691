SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       date_diff('year', min(order_date), max(order_date))::BIGINT AS order_range_years,
       date_diff('month', min(order_date), max(order_date))::BIGINT AS order_range_months
FROM fact_sales
