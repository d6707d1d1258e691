SELECT sum(quantity)::BIGINT AS total_quantity FROM fact_sales
