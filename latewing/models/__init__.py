"""Delay-rate models: estimators, persistence, evaluation and explainability."""
