WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY line_id ORDER BY coalesce(n_users, 0) DESC, product_code)
            AS place
    FROM (SELECT DISTINCT line_id, user_no, product_code FROM candidate_slots)
    LEFT JOIN popularity USING (product_code)
),
judged AS (
    SELECT min(place) AS best
    FROM placed JOIN test_rows USING (user_no, product_code)
    GROUP BY line_id
)
SELECT
    k,
    count(best) AS n_judged,
    count(*) FILTER (best <= k) AS n_hits,
    n_hits / nullif(n_judged, 0) AS hit_rate,
    coalesce(sum(1 / log2(best + 1)) FILTER (best <= k), 0) / nullif(n_judged, 0) AS ndcg
FROM unnest([1, 5, 10, 20]) AS cutoffs(k) LEFT JOIN judged ON true
GROUP BY k
