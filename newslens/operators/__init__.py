"""The analyses, as functions from DataFrames to a DataFrame."""
