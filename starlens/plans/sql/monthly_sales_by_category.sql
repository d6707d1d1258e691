SELECT date_trunc('month', f.order_date)::DATE AS order_month, p.category,
       sum(f.sales_amount)::BIGINT AS total_sales, count(DISTINCT f.customer_key) AS total_customers,
       sum(f.quantity)::BIGINT AS total_quantity
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
