SELECT side, user_no, product_code, order_date FROM active_rows
