-- Orders from the cutoff on, flagged by whether their buyer ordered before it.
WITH o AS (SELECT DISTINCT id, user_id, create_time FROM order_info),
prior AS (SELECT DISTINCT user_id FROM o WHERE create_time < TIMESTAMPTZ '${PRIOR_BUYER_CUTOFF}+00')
SELECT o.id, o.user_id, CASE WHEN p.user_id IS NOT NULL THEN '0' ELSE '1' END AS prior_buyer_flag
FROM o LEFT JOIN prior p ON p.user_id = o.user_id
WHERE o.create_time >= TIMESTAMPTZ '${PRIOR_BUYER_CUTOFF}+00'
