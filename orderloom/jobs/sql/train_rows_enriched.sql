SELECT user_no, product_code, order_date, features, vector
FROM train_rows
JOIN test_users USING (user_no)
LEFT JOIN current_labels ON device_no = user_no
LEFT JOIN usable_vectors USING (product_code)
