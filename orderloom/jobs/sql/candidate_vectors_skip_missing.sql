WITH gathered AS (
    SELECT line_id, count(*) AS n_vectors, flatten(list(vector ORDER BY slot)) AS numbers
    FROM candidate_slots JOIN usable_vectors USING (product_code)
    GROUP BY 1
)
SELECT
    line_id,
    user_no,
    coalesce(n_vectors, 0)::INT AS n_found,
    (len(codes) - n_found)::INT AS n_skipped,
    coalesce(numbers, []) AS vector_values
FROM candidate_lists LEFT JOIN gathered USING (line_id)
