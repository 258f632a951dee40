SELECT *, count(*) OVER (PARTITION BY user_no) AS n_products
FROM listed_history_pairs
QUALIFY n_products > 4
