"""Batch job entry points that read input, compute results and publish them."""
