SELECT category, (sum(cost) // nullif(count(cost), 0))::BIGINT AS average_cost FROM dim_products GROUP BY category
