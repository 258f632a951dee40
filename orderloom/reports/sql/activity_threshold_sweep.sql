SELECT
    min_rows,
    count(*) AS n_users,
    sum(train_users.n_rows)::BIGINT AS n_train_rows,
    count(test_users.n_rows) AS n_common_users,
    coalesce(sum(train_users.n_rows) FILTER (test_users.n_rows > 0), 0)::BIGINT
        AS n_common_train_rows,
    coalesce(sum(test_users.n_rows), 0)::BIGINT AS n_common_test_rows
FROM (SELECT DISTINCT n_rows AS min_rows FROM train_users)
JOIN train_users ON train_users.n_rows >= min_rows
LEFT JOIN test_users USING (user_no)
GROUP BY 1
