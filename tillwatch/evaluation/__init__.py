"""Ranking evaluation for rare events: exact and approximate metrics, curves and calibration."""
