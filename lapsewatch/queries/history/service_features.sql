WITH known AS (
    SELECT s.policy_id, as_of_date, lower(trim(event_type, ' ')) AS kind,
           as_of_date - occurred_at::DATE AS age
    FROM ${snapshot_upsert} s
    LEFT JOIN (SELECT DISTINCT * FROM service_events) e
        ON s.policy_id = e.policy_id AND occurred_at::DATE <= as_of_date AND recorded_at::DATE <= as_of_date
)
SELECT policy_id, as_of_date,
       count(*) FILTER (age < 180 AND kind = 'call') AS calls,
       count(*) FILTER (age < 180 AND kind = 'complaint') AS complaints,
       count(*) FILTER (age < 180 AND kind = 'portal') AS portal_visits,
       count(*) FILTER (age < 180 AND kind = 'change_request') AS change_requests,
       count(*) FILTER (age < 180) - calls - complaints - portal_visits - change_requests AS other_events,
       min(age)::INT AS days_since_contact
FROM known
GROUP BY policy_id, as_of_date
