"""Risk scoring for online payments on Apache Spark: ingestion, features, training, evaluation and streaming."""

__version__ = "0.1.0"
