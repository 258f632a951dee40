WITH stored AS (
    SELECT user_no, product_code, max(order_day) AS stored_date, true AS was_stored
    FROM history
    WHERE user_no <> '' AND product_code <> ''
    GROUP BY user_no, product_code
),
incoming AS (
    SELECT user_no, product_code, max(order_day) AS new_date
    FROM exported_orders
    WHERE user_no IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_no,
    product_code,
    greatest(stored_date, new_date) AS last_date,
    CASE
        WHEN was_stored IS NULL THEN 'inserted'
        WHEN new_date > stored_date OR (stored_date IS NULL AND new_date IS NOT NULL) THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM stored FULL JOIN incoming USING (user_no, product_code)
