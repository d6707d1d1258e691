SELECT category, count(product_id) AS total_products FROM dim_products GROUP BY category
