WITH neighbours AS (
    SELECT a.product_code, b.product_code AS neighbour_code, count(*) AS n_shared
    FROM train_pairs a JOIN train_pairs b USING (user_no)
    WHERE a.product_code <> b.product_code
    GROUP BY 1, 2
    QUALIFY 20 >= row_number() OVER (
        PARTITION BY a.product_code ORDER BY n_shared DESC, neighbour_code
    )
),
scores AS (
    SELECT user_no, neighbour_code AS product_code, sum(n_shared)::BIGINT AS score
    FROM train_pairs JOIN neighbours USING (product_code)
    GROUP BY user_no, neighbour_code
)
SELECT
    user_no,
    (row_number() OVER (PARTITION BY user_no ORDER BY score DESC, product_code))::INT AS rank,
    product_code,
    score
FROM scores ANTI JOIN train_pairs USING (user_no, product_code)
QUALIFY rank <= 10
