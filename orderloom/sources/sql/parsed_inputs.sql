-- The inputs in parsed form. Every query's SQL may select from these.
WITH
order_fields AS (
    SELECT line_id, file_name, line, string_split(replace(line, '"', ''), ',') AS f
    FROM order_lines
),
exported_orders AS (
    SELECT
        line_id, file_name, line,
        len(f) AS n_fields,
        nullif(f[4], '') AS user_no,
        nullif(f[6], '') AS product_code,
        nullif(f[9], '') AS order_date,
        CASE WHEN regexp_full_match(f[9], '[0-9]{8}') AND f[9] >= '0001'
            THEN try_strptime(f[9], '%Y%m%d')::DATE END AS order_day
    FROM order_fields
),
all_rows AS (
    SELECT 'history' AS side, user_no, product_code, order_date, loaded_at FROM order_records
    UNION ALL SELECT 'train', user_no, product_code, order_date, NULL FROM train_rows
    UNION ALL SELECT 'test', user_no, product_code, order_date, NULL FROM test_rows
),
dated_rows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date, '[0-9]{8}') AND order_date >= '0001'
            THEN try_strptime(order_date, '%Y%m%d')::DATE END AS order_day
    FROM all_rows
),
history AS (SELECT * FROM dated_rows WHERE side = 'history'),
split_rows AS (SELECT * FROM dated_rows WHERE side <> 'history'),
listed AS (
    SELECT DISTINCT split_part(replace(line, '"', ''), ',', 1) AS product_code
    FROM catalog_lines
    WHERE product_code <> ''
),
listed_history_pairs AS (
    SELECT user_no, product_code, max(order_day) AS last_date
    FROM history JOIN listed USING (product_code)
    WHERE user_no <> ''
    GROUP BY ALL
),
user_groups AS (
    SELECT
        user_no,
        count(DISTINCT nullif(product_code, '')) AS n_products,
        CASE WHEN n_products > 4 THEN 'diverse' WHEN n_products < 4 THEN 'narrow' ELSE 'neither' END
            AS user_group
    FROM order_records
    WHERE user_no <> ''
    GROUP BY user_no
),
train_users AS (SELECT user_no, count(*) AS n_rows FROM train_rows WHERE user_no <> '' GROUP BY 1),
test_users AS (SELECT user_no, count(*) AS n_rows FROM test_rows WHERE user_no <> '' GROUP BY 1),
active_rows AS (
    SELECT side, user_no, product_code, order_date
    FROM split_rows JOIN train_users USING (user_no)
    WHERE n_rows >= 4
),
train_pairs AS (
    SELECT DISTINCT user_no, product_code FROM train_rows WHERE user_no <> '' AND product_code <> ''
),
popularity AS (SELECT product_code, count(*) AS n_users FROM train_pairs GROUP BY 1),
label_fields AS (
    SELECT line_id, string_split(line, ',') AS f, f[51] AS device_no
    FROM label_lines
    WHERE device_no <> ''
),
label_features AS (
    SELECT
        line_id, device_no,
        -- Positions, counted from 0, of the 35 model features.
        [nullif(f[field_no + 1], '') FOR field_no IN [
            229, 18, 205, 19, 41, 126, 43, 36, 35, 156, 202, 23, 44, 258, 158, 199, 21, 201,
            243, 203, 148, 247, 115, 34, 209, 51, 14, 38, 16, 20, 212, 118, 17, 15, 25
        ]] AS features
    FROM label_fields
),
current_labels AS (
    SELECT * FROM label_features QUALIFY line_id = max(line_id) OVER (PARTITION BY device_no)
),
candidate_lists AS (
    SELECT
        line_id,
        split_part(line, ',', 1) AS user_no,
        [code FOR code IN string_split(line, ',')[2:] IF code <> ''] AS codes
    FROM candidate_lines
    WHERE user_no <> ''
),
candidate_slots AS (
    SELECT line_id, user_no, generate_subscripts(codes, 1) AS slot, unnest(codes) AS product_code
    FROM candidate_lists
),
vector_fields AS (
    SELECT
        line_id,
        nullif(split_part(line, ',', 1), '') AS product_code,
        string_split(rtrim(line, ','), ',')[2:] AS elements
    FROM vector_lines
),
vector_numbers AS (
    SELECT
        *,
        line_id = max(line_id) OVER (PARTITION BY product_code) AS is_last,
        [
            element::DOUBLE FOR element IN elements
            IF regexp_full_match(element, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(element AS DOUBLE))
        ] AS numbers
    FROM vector_fields
),
last_vector_lines AS (SELECT * FROM vector_numbers WHERE is_last AND product_code IS NOT NULL),
usable_vectors AS (
    SELECT product_code, numbers AS vector
    FROM last_vector_lines
    WHERE len(elements) = 16 AND len(numbers) = 16
),
profile_elements AS (
    SELECT user_no, i, count(*) AS n_products, avg(vector[i]) AS element
    FROM train_pairs JOIN usable_vectors USING (product_code), range(1, 17) AS dimensions(i)
    GROUP BY ALL
),
user_profiles AS (
    SELECT user_no, n_products, list(element ORDER BY i) AS mean_vector
    FROM profile_elements
    GROUP BY ALL
)
