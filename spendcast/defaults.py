"""Default forecast settings. Each can be overridden through job parameters."""

FORECAST_MONTH = "2011-12"
TRAINING_MONTH = "2011-11"
SPEND_THRESHOLD = 300
DECISION_THRESHOLD = 0.5
FOLDS = 10
SEED = 42
