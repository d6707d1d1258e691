SELECT 'fact_sales' AS table_name, 7::BIGINT AS column_count, count(*)::BIGINT AS row_count FROM fact_sales
UNION ALL SELECT 'dim_customers', 8, count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', 6, count(*) FROM dim_products
