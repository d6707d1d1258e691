SELECT c.country, sum(f.sales_amount)::BIGINT AS total_sales,
       rank() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST)::BIGINT AS rank_countries
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country
