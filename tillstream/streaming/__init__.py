"""Structured Streaming jobs.

Each ``start_*`` function returns a running query. If ``every`` is set to a trigger interval such as
``"5 seconds"``, the query runs until stopped; otherwise it processes the available data and
terminates. All jobs resume from their ``checkpoint`` and never double-count a replayed batch.
"""
