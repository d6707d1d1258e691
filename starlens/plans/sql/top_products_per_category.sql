SELECT * FROM (
  SELECT p.category, p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue,
         rank() OVER (PARTITION BY p.category ORDER BY sum(f.sales_amount) DESC NULLS LAST)::BIGINT AS rank_in_category
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.category, p.product_name
) t WHERE rank_in_category <= 3
