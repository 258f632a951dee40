WITH common_users AS (
    SELECT train_users.n_rows AS n_train, test_users.n_rows AS n_test
    FROM train_users JOIN test_users USING (user_no)
),
members AS (
    SELECT 'common_train' AS dataset, n_train AS n FROM common_users
    UNION ALL SELECT 'common_test', n_test FROM common_users
    UNION ALL SELECT 'repeat_train', n_train FROM common_users WHERE n_train >= 2
    UNION ALL SELECT 'repeat_test', n_test FROM common_users WHERE n_train >= 2
)
SELECT
    dataset,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_users,
    count(n) FILTER (n >= 4) AS n_users_4_plus,
    count(n) FILTER (n < 4) AS n_users_under_4
FROM unnest(['common_train', 'common_test', 'repeat_train', 'repeat_test']) AS datasets(dataset)
LEFT JOIN members USING (dataset)
GROUP BY dataset
