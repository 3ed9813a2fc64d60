WITH {decoded_orders}
SELECT DISTINCT product FROM orders
