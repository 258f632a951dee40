SELECT line_id, user_no, product_code, order_date
FROM exported_orders
WHERE product_code IS NOT NULL
