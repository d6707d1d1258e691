SELECT year(f.order_date)::BIGINT AS order_year, c.country,
       sum(f.sales_amount)::BIGINT AS total_sales, count(DISTINCT f.order_number) AS total_orders,
       sum(f.quantity)::BIGINT AS total_quantity
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
