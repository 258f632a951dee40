SELECT user_no, product_code AS last_product, last_date
FROM listed_history_pairs
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_no ORDER BY last_date DESC NULLS LAST, product_code DESC
)
