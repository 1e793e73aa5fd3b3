"""Batch jobs that take sources and sinks as arguments and are safe to rerun after a failure."""
