"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, an operator takes *requests*: rows with the ten log fields and
non-null ``ts`` and ``status``. Duplicate rows are counted, strings are compared exactly, null keys
form their own group, and windows and dates are in UTC regardless of the session time zone.
"""
