SELECT model_name, as_of_date, row_number() OVER best_first AS contact_rank, policy_id, lapse_risk,
       expected_value, contact_cost, sum(contact_cost) OVER best_first AS cumulative_cost,
       sum(expected_value) OVER best_first AS cumulative_value
FROM ${priced_scores}
WHERE expected_value > 0
WINDOW best_first AS (PARTITION BY model_name, as_of_date ORDER BY expected_value DESC, policy_id)
QUALIFY cumulative_cost <= budget
