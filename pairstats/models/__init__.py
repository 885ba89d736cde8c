"""Models trained on entries and tables."""
