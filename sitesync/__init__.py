"""Consolidate tables from multiple laboratory sites into a central replica using Apache Spark."""

__version__ = "0.1.0"
