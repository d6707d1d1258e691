SELECT order_date, product_key, count(*) AS lines, sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date, product_key
