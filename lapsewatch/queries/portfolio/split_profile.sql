WITH labels AS (
    FROM ${build_policy_panel}
    UNPIVOT (y FOR target IN (y_surrender_next, y_death_next, y_other_next, y_any_next))
), counted_twice AS (
    SELECT target, policy_id, y, unnest([split, 'all']) AS split FROM labels
)
SELECT target, split, count(*) AS n, count(DISTINCT policy_id) AS n_policies,
       sum(y)::BIGINT AS positives, avg(y) AS event_rate
FROM counted_twice
GROUP BY target, split
