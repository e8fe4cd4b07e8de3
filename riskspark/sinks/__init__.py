"""Data sinks: tables with atomic overwrite or upsert, and the training run log."""
