WITH c AS (
  SELECT year(f.order_date) AS order_year, p.category, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2
), t AS (SELECT *, sum(total_sales) OVER (PARTITION BY order_year) AS year_sales FROM c)
SELECT order_year::BIGINT AS order_year, category, total_sales::BIGINT AS total_sales,
       year_sales::BIGINT AS year_sales,
       round(100.0 * total_sales::DOUBLE / nullif(year_sales, 0)::DOUBLE, 2) AS share_pct
FROM t
