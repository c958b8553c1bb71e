"""Learners that produce MLlib models, plus cross-validation and feature selection."""
