"""Spark jobs that turn labelled security events into instruction data and score models on it."""

__version__ = "0.1.0"
