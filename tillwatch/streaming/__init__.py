"""Structured Streaming jobs over directories of Parquet files.

Each job takes source, output and checkpoint directories, and resumes from the
checkpoint without losing or duplicating rows.
"""
