WITH codes AS (
    SELECT product_code FROM order_records WHERE product_code <> ''
    UNION SELECT product_code FROM listed
    UNION SELECT product_code FROM last_vector_lines
),
totals AS (
    SELECT
        product_code,
        count(order_records.product_code) AS n_orders,
        count(DISTINCT nullif(user_no, '')) AS n_users
    FROM codes LEFT JOIN order_records USING (product_code)
    GROUP BY 1
)
SELECT
    product_code,
    product_code IN (SELECT product_code FROM listed) AS is_listed,
    product_code IN (SELECT product_code FROM last_vector_lines) AS has_vector,
    n_orders,
    n_users
FROM totals
