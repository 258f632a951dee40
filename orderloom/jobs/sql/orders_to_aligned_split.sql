WITH pairs AS (
    SELECT
        user_no, product_code,
        max(order_day) AS last_date,
        CASE WHEN last_date < DATE '2018-11-01' THEN 'train' ELSE 'test' END AS side
    FROM exported_orders JOIN listed USING (product_code)
    WHERE user_no IS NOT NULL AND order_day IS NOT NULL
    GROUP BY user_no, product_code
)
SELECT * FROM pairs
QUALIFY count(DISTINCT side) OVER (PARTITION BY user_no) = 2 AND (
    side = 'train'
    OR row_number() OVER (PARTITION BY user_no ORDER BY last_date DESC, product_code DESC) = 1
)
