WITH c AS (
  SELECT p.category, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.category
), t AS (SELECT category, total_sales, sum(total_sales) OVER () AS overall_sales FROM c)
SELECT category, total_sales::BIGINT AS total_sales, overall_sales::BIGINT AS overall_sales,
       concat(CAST(round(100.0 * total_sales::DOUBLE / nullif(overall_sales, 0)::DOUBLE, 2) AS DECIMAL(38, 2))::VARCHAR
              .regexp_replace('\.?0+$', ''), '%') AS percentage_of_total
FROM t ORDER BY percentage_of_total DESC
