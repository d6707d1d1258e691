SELECT 'fact_unknown_customer' AS check_name,
       (SELECT count(*) FROM fact_sales f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)) AS problem_rows
UNION ALL SELECT 'fact_null_customer', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)
UNION ALL SELECT 'fact_unknown_product', (SELECT count(*) FROM fact_sales f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))
UNION ALL SELECT 'fact_null_date', (SELECT count(*) FROM fact_sales WHERE order_date IS NULL)
UNION ALL SELECT 'fact_null_order_number', (SELECT count(*) FROM fact_sales WHERE order_number IS NULL)
UNION ALL SELECT 'fact_zero_quantity', (SELECT count(*) FROM fact_sales WHERE quantity = 0)
UNION ALL SELECT 'fact_negative_quantity', (SELECT count(*) FROM fact_sales WHERE quantity < 0)
UNION ALL SELECT 'fact_amount_mismatch', (SELECT count(*) FROM fact_sales WHERE sales_amount <> quantity * price)
UNION ALL SELECT 'fact_repeated_lines', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales))
UNION ALL SELECT 'customer_duplicate_key', (SELECT count(customer_key) - count(DISTINCT customer_key) FROM dim_customers)
UNION ALL SELECT 'product_duplicate_key', (SELECT count(product_key) - count(DISTINCT product_key) FROM dim_products)
