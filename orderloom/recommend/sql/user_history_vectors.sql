SELECT user_no, n_products, mean_vector FROM user_profiles
