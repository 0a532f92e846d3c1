"""Analyses that fit Spark ML models. Model size is bounded regardless of input size."""
