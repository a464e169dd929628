WITH newest AS (SELECT policy_id, max(as_of_date) AS as_of_date FROM policy_snapshots GROUP BY policy_id),
to_score AS (
    SELECT *, 'network_v3' AS model_name FROM ${scorable_snapshots} JOIN newest USING (policy_id, as_of_date)
)
SELECT policy_id, as_of_date, snapshot_id, score AS lapse_risk, model_version FROM ${model_scores}
