WITH c AS (
  SELECT customer_key, MAX(order_date) AS last, SUM(sales_amount) AS sales
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1)
SELECT DATE_TRUNC('month', last)::DATE AS last_order_month, COUNT(*) AS lapsed_6_months,
       COUNT(*) FILTER (12 * (2025 - YEAR(last)) + 7 - MONTH(last) > 12) AS lapsed_12_months,
       SUM(sales)::BIGINT AS lifetime_sales
FROM c WHERE 12 * (2025 - YEAR(last)) + 7 - MONTH(last) > 6 GROUP BY 1
