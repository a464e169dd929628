WITH scorable AS ${scorable_snapshots},
changes AS (
    SELECT s.policy_id, s.as_of_date, p.as_of_date AS prior_date,
           s.premium_usd - p.premium_usd AS premium_change_usd,
           premium_change_usd / nullif(p.premium_usd, 0) AS premium_change_rate,
           s.premium_frequency <> p.premium_frequency AS frequency_changed
    FROM scorable s ASOF LEFT JOIN scorable p ON s.policy_id = p.policy_id AND s.as_of_date > p.as_of_date
)
SELECT c.*, (c.as_of_date - rise.as_of_date)::INT AS days_since_increase
FROM changes c
ASOF LEFT JOIN (FROM changes WHERE premium_change_usd > 0) rise
    ON c.policy_id = rise.policy_id AND c.as_of_date >= rise.as_of_date
