SELECT 'report_customers' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT c.customer_key FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key WHERE f.order_date IS NOT NULL)) AS row_count
UNION ALL
SELECT 'report_products',
       (SELECT count(*) FROM (SELECT DISTINCT p.product_key FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE f.order_date IS NOT NULL))
