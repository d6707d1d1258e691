WITH b AS (SELECT DISTINCT order_number, product_name FROM fact_sales JOIN dim_products USING (product_key)
           WHERE order_number IS NOT NULL AND product_name IS NOT NULL),
s AS (SELECT product_name, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_name, y.product_name AS partner_name, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_name <> y.product_name GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_name ORDER BY orders_together DESC, partner_name) AS partner_rank FROM p)
SELECT r.product_name, partner_name, partner_rank, orders_together,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_number) FROM b) / (a.orders::DOUBLE * c.orders) AS lift
FROM r JOIN s a ON a.product_name = r.product_name JOIN s c ON c.product_name = partner_name
WHERE partner_rank <= 5
