WITH scores AS (
    SELECT DISTINCT user_no, product_code, list_cosine_similarity(mean_vector, vector) AS score
    FROM candidate_slots JOIN user_profiles USING (user_no) JOIN usable_vectors USING (product_code)
    WHERE list_dot_product(vector, vector) > 0 AND list_dot_product(mean_vector, mean_vector) > 0
)
SELECT
    user_no,
    (row_number() OVER (PARTITION BY user_no ORDER BY score DESC, product_code))::INT AS rank,
    product_code,
    score
FROM scores
QUALIFY rank <= 10
