SELECT line_id, n_fields::INT AS n_fields, user_no, product_code, order_day AS order_date
FROM exported_orders
