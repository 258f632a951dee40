SELECT
    nullif(user_no, '') AS user_no,
    nullif(product_code, '') AS product_code,
    nullif(order_date, '') AS order_date
FROM test_rows
