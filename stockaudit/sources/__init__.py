"""Table I/O: inputs, configuration, persisted results and scratch storage."""
