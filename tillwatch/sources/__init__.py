"""Typed readers, the feed parser and idempotent table writers."""
