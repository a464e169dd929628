WITH tests AS (
    SELECT *, unnest(['bad_premium', 'bad_tenure', 'bad_dates']) AS rule_name,
           unnest([has_bad_premium, has_bad_tenure, has_bad_dates]) AS broken
    FROM ${checked_versions} WHERE policy_id IS NOT NULL
)
SELECT policy_id, as_of_date, rule_name, count(*) AS n_versions, min(extracted_at) AS first_seen_at,
       NOT bool_or(is_current) AS resolved
FROM tests WHERE broken
GROUP BY policy_id, as_of_date, rule_name
