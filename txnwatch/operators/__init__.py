"""Core fraud analytics, implemented as DataFrame transformations."""
