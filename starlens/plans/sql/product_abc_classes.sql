WITH p AS (SELECT product_key, COALESCE(SUM(sales_amount), 0)::BIGINT AS total_sales FROM fact_sales GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER w AS sales_rank, SUM(total_sales) OVER w AS run, SUM(total_sales) OVER () AS t
      FROM p WINDOW w AS (ORDER BY total_sales DESC, product_key))
SELECT product_key, total_sales, sales_rank, run::BIGINT AS cumulative_sales,
       CASE WHEN t > 0 THEN 100.0 * run::DOUBLE / t::DOUBLE END AS cumulative_pct,
       CASE WHEN t > 0 AND 100 * (run - total_sales) < 80 * t THEN 'A'
            WHEN t > 0 AND 100 * (run - total_sales) < 95 * t THEN 'B' ELSE 'C' END AS abc_class
FROM r
