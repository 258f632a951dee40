WITH per_user AS (
    SELECT side AS dataset, user_no, count(*) AS n FROM split_rows GROUP BY ALL
    UNION ALL SELECT 'active_' || side, user_no, count(*) FROM active_rows GROUP BY ALL
)
SELECT
    dataset,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(*) FILTER (user_no <> '') AS n_users,
    count(*) FILTER (user_no <> '' AND n >= 4) AS n_users_4_plus,
    count(*) FILTER (user_no <> '' AND n < 4) AS n_users_under_4
FROM unnest(['train', 'test', 'active_train', 'active_test']) AS names(dataset)
LEFT JOIN per_user USING (dataset)
GROUP BY 1
