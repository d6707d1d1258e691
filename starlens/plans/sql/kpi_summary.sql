SELECT 'Total Sales' AS measure_name, (SELECT sum(sales_amount) FROM fact_sales)::BIGINT AS measure_value
UNION ALL SELECT 'Total Quantity', (SELECT sum(quantity) FROM fact_sales)::BIGINT
UNION ALL SELECT 'Average Price', (SELECT sum(price) // nullif(count(price), 0) FROM fact_sales)::BIGINT
UNION ALL SELECT 'Total Nr. Orders', (SELECT count(DISTINCT order_number) FROM fact_sales)
UNION ALL SELECT 'Total Nr. Products', (SELECT count(DISTINCT product_name) FROM dim_products)
UNION ALL SELECT 'Total Nr. Customers', (SELECT count(customer_id) FROM dim_customers)
UNION ALL SELECT 'Customers That Ordered', (SELECT count(DISTINCT customer_key) FROM fact_sales)
