SELECT 'product_counts' AS stage, count(DISTINCT f[6]) AS n_rows FROM order_fields
UNION ALL SELECT 'catalog_codes', count(*) FROM listed
UNION ALL SELECT 'last_products', count(DISTINCT user_no)
    FROM exported_orders JOIN listed USING (product_code)
UNION ALL SELECT 'user_features', count(*) FROM label_fields
UNION ALL SELECT 'active_train', count(*) FROM active_rows WHERE side = 'train'
UNION ALL SELECT 'aligned_train', count(*) FROM train_rows JOIN test_users USING (user_no)
UNION ALL SELECT 'expanded_candidates', count(*) FROM candidate_lists WHERE line_id NOT IN (
    SELECT line_id FROM candidate_slots ANTI JOIN last_vector_lines USING (product_code)
)
