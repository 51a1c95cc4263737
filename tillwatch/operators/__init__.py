"""Distributed operators for ordered data with heavily skewed keys."""
