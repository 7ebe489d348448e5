"""Models trained on request logs.

Requests are aggregated into weighted groups before fitting, so each pass of an iterative
algorithm scans far less data than the raw logs. No model samples its training data.
"""
