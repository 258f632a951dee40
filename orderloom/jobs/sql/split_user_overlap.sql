SELECT
    user_no,
    CASE
        WHEN test_users.n_rows IS NULL THEN 'train_only'
        WHEN train_users.n_rows IS NULL THEN 'test_only'
        ELSE 'both'
    END AS membership,
    coalesce(train_users.n_rows, 0) AS n_train_rows,
    coalesce(test_users.n_rows, 0) AS n_test_rows
FROM train_users FULL JOIN test_users USING (user_no)
