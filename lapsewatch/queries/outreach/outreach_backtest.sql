WITH picks AS (
    SELECT model_name, as_of_date, policy_id, 'top_k' AS rule FROM ${outreach_top_k}
    UNION ALL SELECT model_name, as_of_date, policy_id, 'threshold' FROM ${outreach_threshold}
    UNION ALL SELECT model_name, as_of_date, policy_id, 'budget' FROM ${outreach_budget}
    UNION ALL SELECT model_name, as_of_date, policy_id, 'everyone' FROM ${score_log_upsert}
), known AS (
    SELECT *, count(*) FILTER (outcome = 'lapsed') OVER (PARTITION BY model_name, as_of_date) AS all_lapses
    FROM ${stream_delayed_labels}
    WHERE as_of_date < DATE '2008-10-01'
)
SELECT model_name, as_of_date, rule, count(*) AS contacts, count(*) FILTER (outcome = 'lapsed') AS lapses_reached,
       coalesce(sum(contact_cost), 0) AS total_cost, coalesce(sum(expected_value), 0) AS expected_value,
       coalesce(sum(margin_saved * save_rate) FILTER (outcome = 'lapsed'), 0) - total_cost AS realised_value,
       lapses_reached / nullif(max(all_lapses), 0) AS capture_rate
FROM picks
JOIN known USING (model_name, as_of_date, policy_id)
LEFT JOIN ${priced_scores} USING (model_name, as_of_date, policy_id)
GROUP BY 1, 2, 3
