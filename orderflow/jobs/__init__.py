"""Batch jobs that write their results: backfills, exports and snapshots."""
