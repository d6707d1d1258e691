WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS order_date, sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, total_sales::BIGINT AS total_sales,
       (sum(total_sales) OVER w // nullif(count(total_sales) OVER w, 0))::BIGINT AS moving_average_sales
FROM m
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
