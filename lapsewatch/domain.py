"""Constants and defaults shared across the library."""

from datetime import date

# Model features, in model input order.
CATEGORICAL_FEATURES = (
    "gender",
    "premium_frequency",
    "risk_state",
    "underwriting_age",
    "living_place",
    "acc_death_rider",
)
NUMERIC_FEATURES = ("tenure_qtr", "annual_premium")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# The market change in a policy's last observed quarter. It leaks the target, so it is opt-in.
MARKET_CHANGE_COL = "djia"

# Sentinel values for null categories and categories not seen during training.
MISSING_CATEGORY = "__NA__"
UNKNOWN_CATEGORY = "__UNK__"

# Policy termination causes and the panel's look-ahead labels.
TERMINATION_CAUSES = ("surrender", "death", "other")
TARGETS = ("y_surrender_next", "y_death_next", "y_other_next", "y_any_next")
DEFAULT_TARGET = "y_surrender_next"
LAPSE_TARGET = "y_lapse_next_horizon"

# Inclusive end dates of the observation, training and validation periods.
CENSOR_DATE = date(2008, 12, 31)
TRAIN_END = date(2006, 12, 31)
VAL_END = date(2007, 12, 31)

DEFAULT_SEED = 42

# Scores strictly above this count as high risk.
HIGH_RISK_THRESHOLD = 0.7

# Key columns of panel rows, policy snapshots and scoring runs.
PANEL_KEY = ("policy_id", "tenure_qtr")
SNAPSHOT_KEY = ("policy_id", "as_of_date")
RUN_KEY = ("model_name", "as_of_date")

# Names of the saved production models.
BASELINE_MODEL = "logreg_v3"
NETWORK_MODEL = "network_v3"
TERM_MODEL = "network_term_v1"
