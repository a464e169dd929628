-- The current scores whose product has a price, with their expected value and their run's budget.
WITH scores AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, as_of_date) AS budget FROM ${score_log_upsert}
)
SELECT scores.*, margin_saved, save_rate, contact_cost,
       margin_saved * save_rate * lapse_risk - contact_cost AS expected_value
FROM scores JOIN policies USING (policy_id) JOIN products USING (product_code)
WHERE isfinite(margin_saved) AND isfinite(save_rate) AND isfinite(contact_cost) AND contact_cost >= 0
