"""Monitoring for production scoring: input data quality, drift, completeness and auditing."""
