"""End-to-end jobs that take DataFrames and write tables, models and reports to an output directory."""
