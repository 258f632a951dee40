WITH marked AS (
    SELECT
        *,
        product_code NOT IN (SELECT product_code FROM listed) AS is_unlisted,
        line_id > min(line_id) OVER (PARTITION BY line) AS is_resent
    FROM exported_orders
)
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (n_fields < 9) AS n_short,
    count(*) FILTER (user_no IS NULL) AS n_no_user,
    count(*) FILTER (product_code IS NULL) AS n_no_product,
    count(product_code) FILTER (is_unlisted) AS n_unlisted,
    count(*) FILTER (order_day IS NULL) AS n_bad_date,
    count(*) FILTER (is_resent) AS n_resent
FROM marked
GROUP BY 1
