SELECT
    order_date[:6] AS order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY count(*) DESC, product_code))::INT AS rank,
    product_code,
    count(*) AS n_orders,
    count(DISTINCT nullif(user_no, '')) AS n_users
FROM history JOIN listed USING (product_code)
WHERE order_day IS NOT NULL
GROUP BY order_month, product_code
QUALIFY rank <= 10
