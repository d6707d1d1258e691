SELECT p.category, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category
