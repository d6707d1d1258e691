SELECT sum(sales_amount)::BIGINT AS total_sales FROM fact_sales
