"""Batch jobs. Each job takes paths and writes its tables under fixed names in an output directory."""
