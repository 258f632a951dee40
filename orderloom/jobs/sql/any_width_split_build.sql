WITH lines AS (
    SELECT 'train' AS side, line_id, user_no, line FROM exported_orders
    UNION ALL
    SELECT 'test', line_id, nullif(split_part(line, ',', 1), ''), line FROM candidate_lines
), users AS (
    SELECT
        user_no,
        count(*) FILTER (side = 'train') AS n_train,
        count(DISTINCT side) = 2 AS is_common
    FROM lines
    GROUP BY user_no
)
SELECT
    side, line_id, user_no, line,
    n_train >= 4 AS is_active, is_common, is_common AND n_train >= 2 AS is_repeat_user
FROM lines JOIN users USING (user_no)
WHERE n_train >= 4 OR is_common
