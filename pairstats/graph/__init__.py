"""Iterative algorithms on graphs built from pair counts."""
