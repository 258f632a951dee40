WITH identified AS (
    SELECT user_no, product_code FROM order_records WHERE user_no <> '' AND product_code <> ''
),
survivors AS (
    SELECT 'raw' AS stage, user_no, product_code FROM order_records
    UNION ALL SELECT 'identified', user_no, product_code FROM identified
    UNION ALL SELECT 'listed', user_no, product_code
        FROM identified JOIN listed USING (product_code)
    UNION ALL SELECT 'pairs', user_no, product_code FROM listed_history_pairs
    UNION ALL SELECT 'active', user_no, product_code
        FROM listed_history_pairs QUALIFY count(*) OVER (PARTITION BY user_no) > 4
)
SELECT
    names.stage,
    count(survivors.stage) AS n_rows,
    count(DISTINCT nullif(user_no, '')) AS n_users,
    count(DISTINCT nullif(product_code, '')) AS n_products
FROM unnest(['raw', 'identified', 'listed', 'pairs', 'active']) AS names(stage)
LEFT JOIN survivors ON survivors.stage = names.stage
GROUP BY 1
