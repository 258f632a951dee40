WITH pairs AS (
    SELECT user_no, product_code, strftime(min(order_day), '%Y%m') AS order_month
    FROM history JOIN listed USING (product_code)
    WHERE user_no <> '' AND order_day IS NOT NULL
    GROUP BY ALL
), charts AS (
    SELECT months.order_month, product_code, count(*) AS n_pairs
    FROM (SELECT DISTINCT order_month FROM pairs) AS months
    JOIN pairs ON pairs.order_month < months.order_month
    GROUP BY ALL
), offers AS (
    SELECT visits.user_no, visits.order_month, charts.product_code, true AS is_hit
    FROM (SELECT DISTINCT user_no, order_month FROM pairs) AS visits
    JOIN charts USING (order_month)
    ANTI JOIN pairs AS own
        ON own.user_no = visits.user_no
        AND own.product_code = charts.product_code
        AND own.order_month < visits.order_month
    QUALIFY row_number() OVER (
        PARTITION BY visits.user_no, visits.order_month ORDER BY n_pairs DESC, charts.product_code
    ) <= 10
)
SELECT
    order_month,
    count(*) AS n_new_pairs,
    count(DISTINCT user_no) AS n_users,
    count(is_hit) AS n_hits,
    count(DISTINCT user_no) FILTER (is_hit) AS n_hit_users,
    n_hit_users / n_users AS hit_rate
FROM pairs LEFT JOIN offers USING (user_no, order_month, product_code)
GROUP BY order_month
