WITH y AS (
  SELECT year(order_date) AS order_year, sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_year::BIGINT AS order_year, total_sales::BIGINT AS total_sales,
       sum(total_sales) OVER (ORDER BY order_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total_sales
FROM y ORDER BY order_year
