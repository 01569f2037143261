"""Shopper analytics for a marketplace's sale day, on Apache Spark."""

__version__ = "0.2.0"
