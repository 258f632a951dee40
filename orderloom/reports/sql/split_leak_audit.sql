WITH usable AS (SELECT * FROM split_rows WHERE user_no <> '' AND product_code <> ''),
test_pairs AS (
    SELECT user_no, product_code, count(*) AS n, min(order_day) AS first_day
    FROM usable WHERE side = 'test' GROUP BY ALL
),
trained AS (SELECT user_no, max(order_day) AS last_day FROM usable WHERE side = 'train' GROUP BY 1)
SELECT
    user_no,
    product_code,
    (sum(n) OVER (PARTITION BY user_no))::BIGINT AS n_user_test_rows,
    trained.user_no IS NOT NULL AS user_in_train,
    popularity.product_code IS NOT NULL AS product_in_train,
    train_pairs.user_no IS NOT NULL AS pair_in_train,
    last_day > first_day AS train_is_later
FROM test_pairs
LEFT JOIN trained USING (user_no)
LEFT JOIN popularity USING (product_code)
LEFT JOIN train_pairs USING (user_no, product_code)
