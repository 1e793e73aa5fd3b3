"""Joins, windows and ordered scans that stay parallel under heavy key skew."""
