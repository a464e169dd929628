-- The current snapshots that are in force and break no validation rule.
SELECT * REPLACE (if(isfinite(annual_premium), annual_premium, NULL) AS annual_premium)
FROM ${snapshot_upsert}
WHERE policy_status = 'in_force' AND isfinite(premium_usd) AND premium_usd >= 0
  AND tenure_qtr >= 0 AND issue_date <= as_of_date
