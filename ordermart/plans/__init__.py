"""Composed models and reports: pure functions from DataFrames to a DataFrame."""
