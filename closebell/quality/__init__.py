"""Data quality checks for invalid or missing feed data. Findings are returned as DataFrames and never fail a run."""
