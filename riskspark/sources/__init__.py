"""Data sources: stored tables, CSV files, raw export lines and synthetic data."""
