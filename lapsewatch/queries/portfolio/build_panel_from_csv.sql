WITH book AS (SELECT *, duration_raw AS duration, 4 AS horizon FROM ${ingest_policy_csv})
SELECT * FROM ${policy_quarters}
