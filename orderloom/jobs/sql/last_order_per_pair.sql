SELECT user_no, product_code, max(order_day) AS last_date, count(*) AS n_orders
FROM history
WHERE user_no <> '' AND product_code <> ''
GROUP BY ALL
