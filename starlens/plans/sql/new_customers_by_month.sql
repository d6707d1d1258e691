WITH firsts AS (
  SELECT customer_key, date_trunc('month', min(order_date))::DATE AS first_order_month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
)
SELECT fo.first_order_month, count(DISTINCT fo.customer_key) AS new_customers,
       sum(f.sales_amount)::BIGINT AS first_month_sales
FROM firsts fo JOIN fact_sales f
  ON f.customer_key = fo.customer_key AND f.order_date IS NOT NULL
 AND date_trunc('month', f.order_date)::DATE = fo.first_order_month
GROUP BY 1
