WITH r AS (
  SELECT c.customer_key, c.country, sum(f.sales_amount) AS total_sales,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY c.customer_key, c.country
)
SELECT country,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers, sum(total_sales)::BIGINT AS total_sales
FROM r GROUP BY 1, 2
