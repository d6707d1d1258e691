SELECT 'customer' AS key_kind, f.customer_key AS key_value, count(*) AS lines, sum(f.sales_amount)::BIGINT AS total_sales
FROM fact_sales f WHERE f.customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
GROUP BY f.customer_key
UNION ALL
SELECT 'product', f.product_key, count(*), sum(f.sales_amount)::BIGINT
FROM fact_sales f WHERE f.product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
GROUP BY f.product_key
