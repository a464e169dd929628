-- The scores of a batch scoring run over all dates, without the time at which they were made.
WITH to_score AS (SELECT *, unnest(['logreg_v3', 'network_v3']) AS model_name FROM ${scorable_snapshots})
SELECT policy_id, as_of_date, model_name, score AS lapse_risk, model_version, feature_version
FROM ${model_scores}
