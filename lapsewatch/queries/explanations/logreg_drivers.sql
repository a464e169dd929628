WITH named AS (
    SELECT unnest(flatten([[name || '_' || known FOR known IN cat_values[i]] FOR name, i IN cat_cols])
                  || num_cols) AS feature,
           unnest(layer_weights[1][1]) AS coef
    FROM saved_models WHERE model_name = 'logreg_v3'
)
SELECT (row_number() OVER (ORDER BY coef DESC, feature))::INT AS driver_rank, feature, coef,
       abs(coef) AS abs_coef
FROM named
QUALIFY driver_rank <= 25
