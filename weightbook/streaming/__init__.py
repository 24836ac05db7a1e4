"""Structured Streaming jobs.

The jobs do not use watermarks, because a file that arrives days late must still correct historical results.
Their output is independent of arrival order, micro-batch boundaries, restarts and batch retries.
"""
