"""Incremental warehouse loads and streaming window aggregations on Apache Spark."""

__version__ = "0.1.0"
