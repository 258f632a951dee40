WITH cells AS (SELECT generate_subscripts(f, 1) - 1 AS field_no, unnest(f) AS cell FROM label_fields),
tally AS (SELECT *, count(*) AS n FROM cells WHERE field_no NOT IN (0, 50) GROUP BY ALL)
SELECT
    field_no::INT AS field_no,
    coalesce(sum(n) FILTER (cell <> ''), 0)::BIGINT AS n_filled,
    (SELECT count(*) FROM label_fields) - n_filled AS n_missing,
    count(*) FILTER (cell <> '') AS n_distinct,
    first(cell ORDER BY n DESC, cell) FILTER (cell <> '') AS top_value,
    coalesce(max(n) FILTER (cell <> ''), 0) AS top_count
FROM tally
GROUP BY 1
