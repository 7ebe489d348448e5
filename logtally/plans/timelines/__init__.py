"""Error timeline variants and traffic breakdowns by dimension."""
