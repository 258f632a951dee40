SELECT user_no, n_rows, n_rows > 3 AS is_active, n_rows > 1 AS is_repeat_user FROM train_users
