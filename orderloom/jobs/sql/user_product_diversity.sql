SELECT user_no, n_products, user_group FROM user_groups
