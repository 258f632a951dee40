SELECT user_no, product_code, order_date
FROM train_rows ANTI JOIN (SELECT user_no FROM excluded_users WHERE user_no <> '') USING (user_no)
