SELECT
    dataset,
    row_number() OVER (
        PARTITION BY dataset
        ORDER BY user_no NULLS FIRST, side, product_code NULLS FIRST, order_date NULLS FIRST
    ) AS row_position,
    user_no, product_code, order_date
FROM split_rows, unnest([side, 'all']) AS names(dataset)
