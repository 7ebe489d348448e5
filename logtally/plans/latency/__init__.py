"""Latency distributions, tail latency and concurrency."""
