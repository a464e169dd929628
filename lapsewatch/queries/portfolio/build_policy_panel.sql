WITH book AS (SELECT *, 1 AS horizon FROM policies)
SELECT * EXCLUDE (djia) FROM ${policy_quarters}
