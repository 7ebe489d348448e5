"""Structured Streaming jobs that incrementally update tables as log files arrive.

By default, no job drops late data, and results do not depend on micro-batch boundaries or
restarts: each job's final output matches that of a batch job over the same input.
"""
