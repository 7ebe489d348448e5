"""Array arithmetic that the operators run inside their tasks, on one bounded batch at a time."""
