WITH books AS (
    SELECT agent_id, as_of_date, count(*) AS book_size
    FROM ${snapshot_upsert} JOIN policies USING (policy_id)
    WHERE policy_status = 'in_force' AND agent_id IS NOT NULL
    GROUP BY agent_id, as_of_date
), deciding AS (
    SELECT DISTINCT ON (policy_id, as_of_date) agent_id, as_of_date, cause, effective_date
    FROM books JOIN policies USING (agent_id) JOIN terminations USING (policy_id)
    WHERE reported_at::DATE <= as_of_date
    ORDER BY reported_at DESC, notice_id DESC
)
SELECT agent_id, as_of_date, book_size,
       count(*) FILTER (cause IN ('lapse', 'surrender') AND as_of_date - effective_date BETWEEN 0 AND 364)
           AS recent_lapses,
       recent_lapses / (book_size + recent_lapses) AS lapse_rate
FROM books LEFT JOIN deciding USING (agent_id, as_of_date)
GROUP BY agent_id, as_of_date, book_size
