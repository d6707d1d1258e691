SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY total_revenue ASC NULLS FIRST, p.product_name ASC NULLS FIRST
LIMIT 5
