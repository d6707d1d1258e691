SELECT p.product_key, p.product_name, (sum(f.price) // nullif(count(f.price), 0))::BIGINT AS average_price
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_name
