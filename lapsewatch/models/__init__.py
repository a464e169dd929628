"""Risk model training, persistence and scoring."""
