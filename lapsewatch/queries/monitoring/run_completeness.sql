WITH runs AS (
    SELECT model_name, as_of_date
    FROM (SELECT model_name, min(as_of_date) AS first_date FROM score_log GROUP BY model_name)
    JOIN (SELECT as_of_date FROM score_log UNION SELECT as_of_date FROM policy_snapshots)
        ON as_of_date >= first_date
), wanted AS (
    SELECT model_name, as_of_date, policy_id, true AS is_wanted
    FROM runs JOIN ${snapshot_upsert} USING (as_of_date) WHERE policy_status = 'in_force'
), matched AS (
    FROM wanted FULL JOIN ${score_log_upsert} USING (model_name, as_of_date, policy_id)
)
SELECT model_name, as_of_date, count(is_wanted) AS expected, count(run_id) AS delivered,
       count(is_wanted) FILTER (run_id IS NULL) AS missing,
       count(run_id) FILTER (is_wanted IS NULL) AS unexpected,
       (expected - missing) / nullif(expected, 0) AS completeness
FROM runs LEFT JOIN matched USING (model_name, as_of_date)
GROUP BY model_name, as_of_date
