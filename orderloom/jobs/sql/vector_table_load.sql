SELECT
    line_id,
    product_code,
    CASE
        WHEN product_code IS NULL THEN 'no_code'
        WHEN NOT is_last THEN 'superseded'
        WHEN len(elements) <> 16 THEN 'wrong_size'
        WHEN len(numbers) <> 16 THEN 'bad_number'
        ELSE 'loaded'
    END AS status,
    CASE WHEN status = 'loaded' THEN numbers END AS vector
FROM vector_numbers
