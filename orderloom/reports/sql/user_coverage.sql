WITH users AS (
    SELECT user_no FROM all_rows WHERE user_no <> ''
    UNION SELECT device_no FROM label_fields
    UNION SELECT user_no FROM candidate_lists
),
memberships AS (
    SELECT
        user_no IN (SELECT user_no FROM user_groups) AS in_orders,
        user_no IN (SELECT user_no FROM train_users) AS in_train,
        user_no IN (SELECT user_no FROM test_users) AS in_test,
        user_no IN (SELECT device_no FROM label_fields) AS in_labels,
        user_no IN (SELECT user_no FROM candidate_lists) AS in_candidates
    FROM users
)
SELECT *, count(*) AS n_users FROM memberships GROUP BY ALL
