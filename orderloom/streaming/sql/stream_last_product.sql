SELECT user_no, product_code AS last_product, order_day AS last_date
FROM history JOIN listed USING (product_code)
WHERE user_no <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_no ORDER BY order_day DESC NULLS LAST, product_code DESC
)
