SELECT count(DISTINCT customer_key) AS ordering_customers FROM fact_sales
