WITH lines AS (SELECT f.*, YEAR(order_date) AS y FROM fact_sales f WHERE order_date IS NOT NULL),
years AS (SELECT DISTINCT y FROM lines),
standing AS (
  SELECT years.y, l.customer_key, SUM(sales_amount) AS sales,
         12 * (YEAR(MAX(order_date)) - YEAR(MIN(order_date))) + MONTH(MAX(order_date)) - MONTH(MIN(order_date)) AS life
  FROM years JOIN lines l ON l.y <= years.y JOIN dim_customers USING (customer_key) GROUP BY 1, 2),
labelled AS (
  SELECT y, customer_key, CASE WHEN life >= 12 AND sales > 5000 THEN 'VIP'
                               WHEN life >= 12 AND sales <= 5000 THEN 'Regular' ELSE 'New' END AS segment
  FROM standing)
SELECT y AS order_year, previous_segment, segment AS customer_segment, COUNT(*) AS total_customers
FROM (SELECT *, LAG(segment) OVER (PARTITION BY customer_key ORDER BY y) AS previous_segment FROM labelled)
GROUP BY ALL
