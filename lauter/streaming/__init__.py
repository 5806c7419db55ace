"""Structured Streaming implementations of the medallion layers and their monitors.

Jobs do not drop late data. Results are independent of batch boundaries, arrival order, duplicates and restarts.
"""
