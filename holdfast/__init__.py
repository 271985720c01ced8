"""Spark jobs for retention and churn analytics on a learning app."""

__version__ = "0.2.0"
