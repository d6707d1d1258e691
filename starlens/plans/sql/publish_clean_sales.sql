WITH judged AS (
  SELECT *, CASE WHEN order_date IS NULL THEN 'undated'
                 WHEN customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers) THEN 'unknown_customer'
                 WHEN product_key NOT IN (SELECT product_key FROM dim_products) THEN 'unknown_product'
                 ELSE 'clean' END AS outcome FROM fact_sales)
SELECT o AS outcome, COUNT(outcome) AS lines, COALESCE(SUM(sales_amount), 0)::BIGINT AS total_sales,
       COALESCE(SUM(quantity), 0)::BIGINT AS total_quantity
FROM UNNEST(['undated', 'unknown_customer', 'unknown_product', 'clean']) u(o) LEFT JOIN judged ON outcome = o GROUP BY 1
