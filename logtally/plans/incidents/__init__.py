"""Incident detection, incident metrics and error budgets."""
