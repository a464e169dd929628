"""Lapse-risk analytics for life insurance portfolios on Apache Spark."""

__version__ = "0.1.0"
