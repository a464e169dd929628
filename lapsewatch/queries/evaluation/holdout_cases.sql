-- The usable held-out predictions, with `cohort` naming their group and `tie` breaking ties.
SELECT *, {'model_name': model_name, 'split': split} AS cohort, case_id AS tie
FROM holdout_predictions
-- Parquet statistics ignore NaN, and DuckDB drops a range test that they seem to prove.
WHERE y_true IN (0, 1) AND isfinite(y_prob) AND y_prob BETWEEN 0 AND 1
