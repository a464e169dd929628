SELECT policy_id, notice_id, cause, effective_date, reported_at,
       coalesce(cause IN ('lapse', 'surrender'), false) AS is_lapse
FROM (SELECT DISTINCT ON (policy_id) * FROM terminations ORDER BY reported_at DESC, notice_id DESC)
WHERE cause IS DISTINCT FROM 'rescinded' AND effective_date IS NOT NULL
