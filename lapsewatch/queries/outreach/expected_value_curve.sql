WITH trials AS (
    SELECT *, unnest(range(100))::INT AS threshold_percent FROM ${priced_scores}
), decided AS (
    SELECT *, lapse_risk > threshold_percent / 100 AS contacted FROM trials
), curve AS (
    SELECT model_name, as_of_date, threshold_percent, count(*) FILTER (contacted) AS contacts,
           coalesce(sum(contact_cost) FILTER (contacted), 0) AS total_cost,
           coalesce(sum(save_rate * lapse_risk) FILTER (contacted), 0) AS expected_saves,
           coalesce(sum(expected_value ORDER BY policy_id) FILTER (contacted), 0) AS total_value
    FROM decided GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
              PARTITION BY model_name, as_of_date ORDER BY total_value DESC, threshold_percent DESC
          ) = 1 AS is_best
FROM curve
