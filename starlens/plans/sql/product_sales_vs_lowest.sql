WITH y AS (
  SELECT year(f.order_date) AS order_year, p.product_name, sum(f.sales_amount) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT order_year::BIGINT AS order_year, product_name, current_sales::BIGINT AS current_sales,
       min(current_sales) OVER (PARTITION BY product_name)::BIGINT AS lowest_sales,
       (current_sales - min(current_sales) OVER (PARTITION BY product_name))::BIGINT AS diff_lowest
FROM y
