SELECT country, count(customer_id) AS total_customers FROM dim_customers GROUP BY country
