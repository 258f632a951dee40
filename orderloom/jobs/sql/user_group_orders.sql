SELECT user_group, user_no, product_code, order_date
FROM order_records JOIN user_groups USING (user_no)
WHERE order_date <> '' AND user_group <> 'neither'
