SELECT * FROM (
  SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue,
         rank() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST)::BIGINT AS rank_products
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name
) t WHERE rank_products <= 5
