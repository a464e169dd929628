-- The category values of `inspected` that the saved network does not list.
WITH known AS (
    SELECT unnest(cat_cols) AS feature, unnest(cat_values) AS listed
    FROM saved_models WHERE model_name = 'network_v3'
), cells AS (
    FROM inspected UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider))
)
SELECT snapshot_id, as_of_date, feature, coalesce(cell, '__NA__') AS category
FROM cells JOIN known USING (feature)
WHERE NOT list_contains(listed, category)
