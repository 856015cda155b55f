"""Models trained on the rental and import tables."""
