WITH pairs AS (
    SELECT user_no, product_code, count(*) AS n
    FROM order_records
    WHERE user_no <> '' AND product_code <> ''
    GROUP BY ALL
)
SELECT
    product_code,
    sum(n)::BIGINT AS n_orders,
    count(*) AS n_users,
    count(*) FILTER (n >= 2) AS n_repeat_users,
    max(n) AS max_user_orders,
    (n_orders - n_users) / n_orders AS repeat_share
FROM pairs
GROUP BY 1
