WITH matches AS (
    SELECT
        line_id,
        count(DISTINCT product_code) FILTER (side = 'train') AS n_in_train,
        bool_or(side = 'test') AS any_in_test
    FROM candidate_slots JOIN split_rows USING (user_no, product_code)
    GROUP BY 1
)
SELECT
    line_id,
    user_no,
    len(codes)::INT AS n_products,
    len(list_distinct(codes))::INT AS n_distinct,
    coalesce(n_in_train, 0)::INT AS n_already_ordered,
    coalesce(any_in_test, false) AS has_test_product
FROM candidate_lists LEFT JOIN matches USING (line_id)
