"""Models trained on the order archive."""
