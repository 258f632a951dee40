SELECT user_no, product_code, order_date FROM order_records JOIN listed USING (product_code)
