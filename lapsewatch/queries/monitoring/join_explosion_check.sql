WITH matches AS (
    SELECT (SELECT count(*) FROM policies t WHERE t.policy_id = s.policy_id) AS policies,
           (SELECT count(*) FROM payments t WHERE t.policy_id = s.policy_id) AS payments,
           (SELECT count(*) FROM service_events t WHERE t.policy_id = s.policy_id) AS service_events,
           (SELECT count(*) FROM terminations t WHERE t.policy_id = s.policy_id) AS terminations,
           (SELECT count(*) FROM products t WHERE t.product_code = s.product_code) AS products,
           (SELECT count(*) FROM macro_releases t WHERE t.quarter_end = s.as_of_date) AS macro_releases
    FROM policy_snapshots s
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL, NULL
)
SELECT source_table, count(m) AS left_rows, count(*) FILTER (m = 0) AS unmatched_rows,
       count(*) FILTER (m > 1) AS multiplied_rows, coalesce(max(m), 0) AS max_matches,
       (coalesce(sum(m), 0) + unmatched_rows)::BIGINT AS joined_rows, joined_rows > left_rows AS explodes
FROM matches UNPIVOT INCLUDE NULLS (m FOR source_table IN (
    policies, payments, service_events, terminations, products, macro_releases))
GROUP BY source_table
