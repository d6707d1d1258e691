SELECT strftime(order_date, '%Y-%b') AS order_date, sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS total_customers, sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
