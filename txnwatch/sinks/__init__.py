"""Table, topic and quarantine sinks that jobs write to and read from."""
