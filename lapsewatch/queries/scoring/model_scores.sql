-- The rows of `to_score` with the `score` of the saved model that each names in `model_name`.
WITH RECURSIVE inputs AS MATERIALIZED ${model_inputs},
layers AS (
    SELECT model_name, len(layer_biases) AS depth, generate_subscripts(layer_biases, 1) AS layer,
           unnest(layer_weights) AS weights, unnest(layer_biases) AS biases
    FROM saved_models
), units AS MATERIALIZED (
    SELECT model_name, layer, layer = depth AS is_last, generate_subscripts(biases, 1) AS unit,
           unnest(weights) AS weights, unnest(biases) AS bias
    FROM layers
), profiles AS MATERIALIZED (
    SELECT row_number() OVER () AS profile, * FROM (SELECT DISTINCT model_name, input_vector FROM inputs)
), signals(profile, model_name, layer, is_last, signal) AS (
    SELECT profile, model_name, 0::BIGINT, false, input_vector FROM profiles
    UNION ALL
    SELECT profile, u.model_name, u.layer, u.is_last,
           list(greatest(list_dot_product(signal, weights) + bias, if(u.is_last, NULL, 0)) ORDER BY unit)
    FROM signals s JOIN units u ON u.model_name = s.model_name AND u.layer = s.layer + 1
    GROUP BY profile, u.model_name, u.layer, u.is_last
)
SELECT inputs.* EXCLUDE (input_vector), 1 / (1 + exp(-signal[1])) AS score
FROM inputs JOIN profiles USING (model_name, input_vector) JOIN signals USING (profile)
WHERE is_last
