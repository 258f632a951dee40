SELECT side, user_no, product_code, order_date, train_users.n_rows >= 2 AS is_repeat_user
FROM split_rows JOIN train_users USING (user_no) JOIN test_users USING (user_no)
