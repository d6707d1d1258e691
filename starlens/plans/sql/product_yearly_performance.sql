WITH y AS (
  SELECT year(f.order_date) AS order_year, p.product_name, sum(f.sales_amount) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT order_year, product_name, current_sales,
         sum(current_sales) OVER (PARTITION BY product_name) // nullif(count(current_sales) OVER (PARTITION BY product_name), 0) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_year_sales
  FROM y
)
SELECT order_year::BIGINT AS order_year, product_name, current_sales::BIGINT AS current_sales,
       avg_sales::BIGINT AS avg_sales, (current_sales - avg_sales)::BIGINT AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       previous_year_sales::BIGINT AS previous_year_sales,
       (current_sales - previous_year_sales)::BIGINT AS diff_previous_year,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'Increase' WHEN current_sales - previous_year_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS previous_year_change
FROM s ORDER BY product_name, order_year
