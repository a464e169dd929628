-- Each snapshot version once, with its number of copies, its faults and whether it is the current one.
SELECT *,
       premium_usd IS NULL OR NOT isfinite(premium_usd) OR premium_usd < 0 AS has_bad_premium,
       tenure_qtr IS NULL OR tenure_qtr < 0 AS has_bad_tenure,
       issue_date IS NULL OR issue_date > as_of_date AS has_bad_dates,
       snapshot_id IN (SELECT snapshot_id FROM ${snapshot_upsert}) AS is_current
FROM (SELECT *, count(*) AS copies FROM policy_snapshots GROUP BY ALL)
