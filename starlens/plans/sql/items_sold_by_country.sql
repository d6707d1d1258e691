SELECT c.country, sum(f.quantity)::BIGINT AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country
