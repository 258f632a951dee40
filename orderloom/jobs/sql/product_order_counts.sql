SELECT f[6] AS product_code, count(*) AS n_orders
FROM order_fields
WHERE len(f) >= 6
GROUP BY 1
