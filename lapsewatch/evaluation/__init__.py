"""Model evaluation on DataFrames with a label column `y_true` and a score column `y_prob`."""
