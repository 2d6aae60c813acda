"""Oilfield analytics on Spark: a Parquet data lake, marts, analyses, models and streaming jobs."""

__version__ = "0.1.0"
