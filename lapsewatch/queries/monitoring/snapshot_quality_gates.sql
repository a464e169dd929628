WITH inspected AS ${checked_versions}
SELECT as_of_date, admin_system, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (policy_id IS NULL) AS missing_id,
       count(policy_id) FILTER (NOT is_current) AS superseded,
       count(*) FILTER (is_current) AS n_current,
       count(*) FILTER (is_current AND has_bad_premium) AS bad_premium,
       count(*) FILTER (is_current AND has_bad_tenure) AS bad_tenure,
       count(*) FILTER (is_current AND has_bad_dates) AS bad_dates,
       count(*) FILTER (is_current AND (has_bad_premium OR has_bad_tenure OR has_bad_dates)) AS failing,
       count(*) FILTER (is_current AND snapshot_id IN (SELECT snapshot_id FROM ${unknown_values}))
           AS unknown_category,
       100 * (failing + missing_id) <= n_current AS passed
FROM inspected
GROUP BY as_of_date, admin_system
