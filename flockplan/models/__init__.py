"""Lightweight models trained on Spark aggregates and saved as Parquet tables."""
