"""Streaming jobs that consume the order topic and update their results with each micro-batch."""
