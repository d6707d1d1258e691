SELECT count(*) AS lines, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS ordering_customers
FROM fact_sales
