WITH j AS (
  SELECT p.category, p.subcategory, f.sales_amount, f.quantity
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
)
SELECT 'subcategory' AS level, category, subcategory, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM j GROUP BY category, subcategory
UNION ALL
SELECT 'category', category, NULL, sum(sales_amount)::BIGINT, sum(quantity)::BIGINT FROM j GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, sum(sales_amount)::BIGINT, sum(quantity)::BIGINT FROM j
