"""Exact algorithms that stay distributed under heavy key skew."""
