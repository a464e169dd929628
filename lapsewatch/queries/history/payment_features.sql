WITH known AS (
    SELECT s.policy_id, as_of_date, paid_to_date, entry_type, entry_date, amount_cents,
           as_of_date - entry_date < 180 AS recent
    FROM ${snapshot_upsert} s
    LEFT JOIN (SELECT DISTINCT * FROM payments) p
        ON s.policy_id = p.policy_id AND entry_date <= as_of_date AND recorded_at::DATE <= as_of_date
)
SELECT policy_id, as_of_date,
       count(*) FILTER (recent AND entry_type = 'paid') AS paid_count,
       count(*) FILTER (recent AND entry_type = 'missed') AS missed_count,
       count(*) FILTER (recent AND entry_type = 'reversed') AS reversal_count,
       count(*) FILTER (recent AND entry_type = 'reinstated') AS reinstatement_count,
       coalesce(sum(amount_cents) FILTER (recent AND entry_type IN ('paid', 'reversed')), 0)::BIGINT
           AS net_paid_cents,
       (as_of_date - max(entry_date) FILTER (entry_type = 'paid'))::INT AS days_since_payment,
       if(as_of_date < paid_to_date, 0, as_of_date - paid_to_date)::INT AS days_past_due,
       CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due = 0 THEN '0'
            WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
            WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS past_due_bucket
FROM known
GROUP BY policy_id, as_of_date, paid_to_date
