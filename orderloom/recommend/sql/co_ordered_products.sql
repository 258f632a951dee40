WITH shared AS (
    SELECT a.product_code, b.product_code AS neighbour_code, count(*) AS n_shared
    FROM train_pairs a JOIN train_pairs b USING (user_no)
    WHERE a.product_code <> b.product_code
    GROUP BY ALL
)
SELECT
    shared.product_code,
    (row_number() OVER (
        PARTITION BY shared.product_code ORDER BY n_shared DESC, neighbour_code
    ))::INT AS rank,
    neighbour_code,
    n_shared,
    n_shared / sqrt(own.n_users * other.n_users) AS cosine
FROM shared
JOIN popularity own ON own.product_code = shared.product_code
JOIN popularity other ON other.product_code = neighbour_code
QUALIFY rank <= 20
