SELECT p.product_name, sum(f.quantity)::BIGINT AS total_quantity
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY total_quantity DESC NULLS LAST, p.product_name ASC NULLS FIRST
LIMIT 5
