"""Batch and streaming fraud detection for payment transactions on Apache Spark."""

from txnwatch.config import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
