WITH book AS (FROM policies)
SELECT policy_id, duration_p99, duration_scale, duration_qtr,
       coalesce(duration_qtr, quarters_until_censored)::INT AS duration_obs_qtr,
       coalesce(duration_obs_qtr >= 2, false) AS at_risk
FROM ${survival_times}
