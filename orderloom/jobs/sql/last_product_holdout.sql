SELECT
    *,
    CASE row_number() OVER (
        PARTITION BY user_no ORDER BY last_date DESC NULLS LAST, product_code DESC
    ) WHEN 1 THEN 'test' ELSE 'train' END AS side
FROM listed_history_pairs
QUALIFY count(*) OVER (PARTITION BY user_no) > 4
