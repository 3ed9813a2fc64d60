WITH {decoded_orders},
p AS (SELECT product, SUM(revenue_cents) AS c FROM priced GROUP BY product)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c DESC, product) AS INTEGER) AS rank_no,
       product, CAST(c AS DOUBLE) / 100 AS revenue
FROM p ORDER BY c DESC, product LIMIT 3
