SELECT line_id, user_no, order_date
FROM exported_orders
WHERE n_fields >= 6 AND product_code IS NULL
