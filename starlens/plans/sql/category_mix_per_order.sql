WITH l AS (
  SELECT f.order_number, p.category, f.sales_amount
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_number IS NOT NULL
), o AS (
  SELECT order_number, count(DISTINCT category) AS categories_per_order, sum(sales_amount) AS sales
  FROM l GROUP BY 1
), s AS (
  SELECT categories_per_order, count(*) AS orders, sum(sales) AS total_sales FROM o GROUP BY 1
)
SELECT categories_per_order::BIGINT AS categories_per_order, orders::BIGINT AS orders,
       round(100.0 * orders::DOUBLE / nullif(sum(orders) OVER (), 0)::DOUBLE, 2) AS pct_of_orders,
       total_sales::BIGINT AS total_sales
FROM s
