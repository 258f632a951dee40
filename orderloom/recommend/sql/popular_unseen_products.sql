WITH chart AS (SELECT * FROM popularity JOIN listed USING (product_code)),
offers AS (SELECT user_no, product_code, n_users FROM test_users, chart)
SELECT
    user_no,
    (row_number() OVER (PARTITION BY user_no ORDER BY n_users DESC, product_code))::INT AS rank,
    product_code,
    n_users
FROM offers ANTI JOIN train_pairs USING (user_no, product_code)
QUALIFY rank <= 10
