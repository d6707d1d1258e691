WITH d AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT customer_key, min(order_date) AS first_order_date FROM d GROUP BY 1
), nexts AS (
  SELECT f.customer_key, f.first_order_date, min(d.order_date) AS next_order_date
  FROM firsts f LEFT JOIN d ON d.customer_key = f.customer_key AND d.order_date > f.first_order_date
  GROUP BY 1, 2
), c AS (
  SELECT date_trunc('month', first_order_date)::DATE AS first_order_month,
         count(*) AS new_customers,
         count(*) FILTER (WHERE next_order_date <= first_order_date + INTERVAL 3 MONTH) AS repeat_3m,
         count(*) FILTER (WHERE next_order_date <= first_order_date + INTERVAL 6 MONTH) AS repeat_6m,
         count(*) FILTER (WHERE next_order_date <= first_order_date + INTERVAL 12 MONTH) AS repeat_12m
  FROM nexts GROUP BY 1
)
SELECT first_order_month, new_customers::BIGINT AS new_customers,
       repeat_3m::BIGINT AS repeat_3m, repeat_6m::BIGINT AS repeat_6m, repeat_12m::BIGINT AS repeat_12m,
       round(100.0 * repeat_3m::DOUBLE / nullif(new_customers, 0)::DOUBLE, 2) AS repeat_3m_pct,
       round(100.0 * repeat_6m::DOUBLE / nullif(new_customers, 0)::DOUBLE, 2) AS repeat_6m_pct,
       round(100.0 * repeat_12m::DOUBLE / nullif(new_customers, 0)::DOUBLE, 2) AS repeat_12m_pct
FROM c
