WITH b AS (
  SELECT customer_key, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
), t AS (
  SELECT revenue, ntile(10) OVER (ORDER BY revenue, customer_key) AS value_band FROM b
), g AS (
  SELECT value_band, count(*) AS customers, min(revenue) AS min_revenue,
         max(revenue) AS max_revenue, sum(revenue) AS total_revenue
  FROM t GROUP BY 1
)
SELECT value_band::INTEGER AS value_band, customers::BIGINT AS customers,
       min_revenue, max_revenue, total_revenue::BIGINT AS total_revenue,
       round(100.0 * total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE, 2) AS pct_of_revenue
FROM g
