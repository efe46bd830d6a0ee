"""Data quality checks for missing, corrupt, unmatched and duplicate input data."""
