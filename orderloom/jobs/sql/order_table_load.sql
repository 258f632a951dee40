-- A line is one CSV record if its comma-terminated tokens add up to the whole line.
WITH tokenized AS (
    SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS tokens
    FROM order_lines
),
records AS (
    SELECT
        line_id,
        array_to_string(tokens, ',') = line AND len(tokens) >= 9 AS is_record,
        [
            CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"') ELSE token END
            FOR token IN tokens
        ] AS f
    FROM tokenized
),
checked AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(f[9], '[0-9]{8}') AND f[9] >= '0001'
            THEN try_strptime(f[9], '%Y%m%d')::DATE END AS order_day,
        CASE
            WHEN NOT is_record THEN 'malformed'
            WHEN f[4] = '' THEN 'no_user'
            WHEN f[6] = '' THEN 'no_product'
            WHEN order_day IS NULL THEN 'bad_date'
            ELSE 'loaded'
        END AS status
    FROM records
)
SELECT
    line_id,
    status,
    CASE WHEN status = 'loaded' THEN f[4] END AS user_no,
    CASE WHEN status = 'loaded' THEN f[6] END AS product_code,
    CASE WHEN status = 'loaded' THEN order_day END AS order_date
FROM checked
