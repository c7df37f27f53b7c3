"""Model and check operators: pure functions from DataFrames to a DataFrame."""
