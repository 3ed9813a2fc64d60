WITH {decoded_orders}
SELECT product, CAST(SUM(revenue_cents) AS DOUBLE) / 100 AS revenue FROM priced GROUP BY product
