SELECT YEAR(order_date) AS order_year, category, SUM(sales_amount)::BIGINT AS total_sales,
       SUM(sales_amount) FILTER (cost IS NOT NULL)::BIGINT AS costed_sales,
       SUM(quantity * cost) FILTER (sales_amount IS NOT NULL)::BIGINT AS total_cost,
       costed_sales - total_cost AS gross_profit,
       100.0 * gross_profit::DOUBLE / NULLIF(costed_sales, 0)::DOUBLE AS margin_pct
FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE order_date IS NOT NULL GROUP BY 1, 2
