SELECT line_id, user_no, product_code, order_day AS order_date
FROM exported_orders JOIN listed USING (product_code)
