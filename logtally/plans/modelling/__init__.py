"""Model training and scoring on stored requests."""
