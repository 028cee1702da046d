"""Structured Streaming jobs whose results are independent of micro-batch boundaries and restarts.

Each job takes its input streams and a `Target`, and returns the running query. No job uses a
watermark: rows may arrive months late and out of order, and are excluded based only on their own
column values.
"""
