WITH members AS (
    SELECT unnest([user_group, 'all']) AS report_line, user_no, order_date
    FROM order_records JOIN user_groups USING (user_no)
)
SELECT
    report_line AS user_group,
    count(DISTINCT user_no) AS n_users,
    count(DISTINCT user_no) FILTER (order_date <> '') AS n_dated_users,
    count(*) FILTER (order_date <> '') AS n_dated_orders
FROM unnest(['diverse', 'narrow', 'neither', 'all']) AS names(report_line)
LEFT JOIN members USING (report_line)
GROUP BY 1
