SELECT
    dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY user_no NULLS FIRST, line_id) AS row_position,
    user_no, line_id, line
FROM (
    SELECT 'order_lines' AS dataset, user_no, line_id, line FROM exported_orders
    UNION ALL
    SELECT 'candidate_lines', nullif(split_part(line, ',', 1), ''), line_id, line FROM candidate_lines
    UNION ALL
    SELECT 'label_lines', nullif(split_part(line, ',', 51), ''), line_id, line FROM label_lines
)
