WITH pairs AS (
    SELECT user_no, product_code, max(order_day) AS last_date
    FROM exported_orders JOIN listed USING (product_code)
    WHERE user_no IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_no,
    count(*) OVER (PARTITION BY user_no) AS n_products,
    n_products > 4 AS is_active,
    product_code AS last_product,
    last_date
FROM pairs
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_no ORDER BY last_date DESC NULLS LAST, product_code DESC
)
