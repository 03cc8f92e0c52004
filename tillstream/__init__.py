"""Batch and streaming sales analytics for a shop's purchase feed, built on Apache Spark."""

__version__ = "0.1.0"
