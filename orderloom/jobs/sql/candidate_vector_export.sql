WITH gathered AS (
    SELECT line_id, count(elements) AS n_known, flatten(list(elements ORDER BY slot)) AS elements
    FROM candidate_slots
    LEFT JOIN (SELECT product_code, elements FROM last_vector_lines) USING (product_code)
    GROUP BY 1
)
SELECT
    line_id,
    user_no,
    len(codes)::INT AS n_products,
    array_to_string(list_concat([user_no], coalesce(elements, [])), ',') AS expanded
FROM candidate_lists LEFT JOIN gathered USING (line_id)
WHERE len(codes) = coalesce(n_known, 0)
