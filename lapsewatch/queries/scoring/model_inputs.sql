-- The rows of `to_score` with the `input_vector` of the saved model that each names in `model_name`.
WITH widened AS (
    FROM to_score UNION ALL BY NAME SELECT NULL::INT AS months_to_level_end WHERE false
), looked_up AS (
    SELECT r.*, model_version, feature_version,
           [coalesce(list_position(cat_values[i], coalesce(CASE name
                WHEN 'gender' THEN gender WHEN 'premium_frequency' THEN premium_frequency
                WHEN 'risk_state' THEN risk_state WHEN 'underwriting_age' THEN underwriting_age
                WHEN 'living_place' THEN living_place WHEN 'acc_death_rider' THEN acc_death_rider
            END, '__NA__')), 0) FOR name, i IN cat_cols] AS ids,
           [(CASE name
                WHEN 'tenure_qtr' THEN tenure_qtr WHEN 'annual_premium' THEN annual_premium
                WHEN 'months_to_level_end' THEN months_to_level_end
            END - num_mean[i]) / num_std[i] FOR name, i IN num_cols] AS z_scores
    FROM widened r JOIN saved_models USING (model_name)
)
SELECT r.* EXCLUDE (ids, z_scores),
       flatten([if(len(embedding_tables) > 0, embedding_tables[i][id + 1],
                   [(j = id)::INT::DOUBLE FOR j IN generate_series(1, len(cat_values[i]))])
                FOR id, i IN ids])
           || [if(isfinite(z), z, 0) FOR z IN z_scores] AS input_vector
FROM looked_up r JOIN saved_models USING (model_name)
