"""Parsing, line count reconciliation and the four core tables."""
