"""Customer spend forecasting on Spark: from a raw order log to labels, features, models and scores."""

__version__ = "0.1.0"
