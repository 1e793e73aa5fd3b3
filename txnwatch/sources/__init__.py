"""Batch and streaming readers for stored tables and ledger files."""
