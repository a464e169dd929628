WITH entries AS (
    SELECT *, max(entry_date) FILTER (entry_type = 'paid') OVER (PARTITION BY policy_id) AS last_paid
    FROM (SELECT DISTINCT * FROM payments WHERE policy_id IS NOT NULL)
)
SELECT policy_id, count(*) AS entries,
       coalesce(sum(amount_cents) FILTER (entry_type IN ('paid', 'reversed')), 0)::BIGINT AS net_paid_cents,
       max(last_paid) AS last_paid_date,
       count(*) FILTER (entry_type = 'missed' AND (last_paid IS NULL OR entry_date > last_paid))
           AS missed_since_paid,
       missed_since_paid > 0 AS delinquent
FROM entries
GROUP BY policy_id
