WITH o AS (
  SELECT order_number, count(*) AS lines_per_order, sum(sales_amount) AS sales
  FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number
), s AS (
  SELECT lines_per_order, count(*) AS orders, sum(sales) AS total_sales FROM o GROUP BY 1
)
SELECT lines_per_order::BIGINT AS lines_per_order, orders::BIGINT AS orders,
       round(100.0 * orders::DOUBLE / nullif(sum(orders) OVER (), 0)::DOUBLE, 2) AS pct_of_orders,
       total_sales::BIGINT AS total_sales,
       total_sales::DOUBLE / orders::DOUBLE AS avg_order_sales
FROM s
