"""Spark jobs and analytics for the daily composition of stock indexes."""

__version__ = "0.1.0"
