SELECT
    product_code,
    count(*) AS n_mentions,
    count(DISTINCT line_id) AS n_lines,
    count(DISTINCT user_no) AS n_users
FROM candidate_slots ANTI JOIN last_vector_lines USING (product_code)
GROUP BY 1
