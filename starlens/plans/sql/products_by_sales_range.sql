WITH r AS (
  SELECT p.product_key, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY p.product_key
)
SELECT CASE WHEN total_sales >= 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       count(product_key) AS total_products
FROM r GROUP BY 1
