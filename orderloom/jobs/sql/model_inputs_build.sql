WITH published AS (
    SELECT 'active_users' AS dataset, user_no FROM train_users WHERE n_rows >= 4
    UNION ALL SELECT 'active_' || side, user_no FROM active_rows
    UNION ALL SELECT 'sorted_' || side, user_no FROM split_rows
    UNION ALL SELECT 'sorted_all', user_no FROM split_rows
    UNION ALL SELECT user_group || '_orders', user_no
        FROM order_records JOIN user_groups USING (user_no) WHERE order_date <> ''
    UNION ALL SELECT 'missing_product', f[4] FROM order_fields WHERE f[6] = ''
    UNION ALL SELECT 'user_features', device_no FROM label_fields
)
SELECT
    names.dataset,
    count(published.dataset) AS n_rows,
    count(DISTINCT nullif(user_no, '')) AS n_users
FROM unnest([
    'active_users', 'active_train', 'active_test', 'sorted_train', 'sorted_test', 'sorted_all',
    'diverse_orders', 'narrow_orders', 'missing_product', 'user_features'
]) AS names(dataset)
LEFT JOIN published ON published.dataset = names.dataset
GROUP BY 1
