WITH c AS (
  SELECT year(f.order_date) AS order_year, p.category,
         coalesce(sum(CASE WHEN f.quantity > 0 THEN f.quantity END), 0) AS sold_units,
         coalesce(sum(CASE WHEN f.quantity < 0 THEN -f.quantity END), 0) AS returned_units,
         coalesce(sum(CASE WHEN f.quantity > 0 THEN f.sales_amount END), 0) AS sold_sales,
         coalesce(sum(CASE WHEN f.quantity < 0 THEN -f.sales_amount END), 0) AS returned_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT order_year::BIGINT AS order_year, category,
       sold_units::BIGINT AS sold_units, returned_units::BIGINT AS returned_units,
       round(100.0 * returned_units::DOUBLE / nullif(sold_units, 0)::DOUBLE, 2) AS unit_return_pct,
       sold_sales::BIGINT AS sold_sales, returned_sales::BIGINT AS returned_sales,
       round(100.0 * returned_sales::DOUBLE / nullif(sold_sales, 0)::DOUBLE, 2) AS sales_return_pct
FROM c
