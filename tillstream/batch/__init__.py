"""Batch write jobs: publishing, backfills, and store and archive maintenance."""
