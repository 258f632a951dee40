SELECT
    order_day,
    product_code,
    count(*) FILTER (loaded_at::DATE - order_day <= 7) AS n_on_time,
    count(*) FILTER (loaded_at::DATE - order_day > 7) AS n_late
FROM history
WHERE order_day IS NOT NULL AND product_code <> ''
GROUP BY ALL
