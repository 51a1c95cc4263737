"""Operational metrics: traffic, state size and serving latency."""
