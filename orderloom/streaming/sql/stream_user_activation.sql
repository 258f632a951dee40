WITH first_seen AS (
    SELECT user_no, product_code, min(loaded_at) AS seen_at
    FROM order_records
    WHERE user_no <> '' AND product_code <> ''
    GROUP BY ALL
)
SELECT user_no, list(seen_at ORDER BY seen_at)[5] AS activated_at, count(*) AS n_products
FROM first_seen
GROUP BY 1
HAVING n_products > 4
