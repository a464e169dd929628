WITH entries AS (
    SELECT l.*, coalesce(isfinite(l.lapse_risk) AND l.lapse_risk BETWEEN 0 AND 1, false) AS is_valid,
           c.run_id IS NOT NULL AS stands, s.extracted_at
    FROM (SELECT *, count(*) AS copies FROM score_log GROUP BY ALL) l
    LEFT JOIN ${score_log_upsert} c ON l.policy_id = c.policy_id AND l.run_id = c.run_id
    LEFT JOIN ${snapshot_upsert} s ON l.policy_id = s.policy_id AND l.as_of_date = s.as_of_date
), runs AS (
    SELECT run_id, as_of_date, model_name, model_version, feature_version, max(scored_at) AS finished_at,
           sum(copies)::BIGINT AS rows_logged, count(*) FILTER (NOT is_valid) AS invalid_scores,
           count(*) FILTER (stands) AS standing_scores,
           count(*) FILTER (is_valid AND NOT stands) AS replaced_scores,
           count(*) FILTER (stands AND extracted_at > scored_at) AS stale_scores
    FROM entries GROUP BY ALL
)
SELECT run_id, as_of_date, model_name, model_version, feature_version, finished_at,
       (SELECT max(extracted_at) FROM policy_snapshots s
        WHERE s.as_of_date = runs.as_of_date AND extracted_at <= finished_at) AS input_version,
       rows_logged, invalid_scores, standing_scores, replaced_scores, stale_scores
FROM runs
