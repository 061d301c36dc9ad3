"""Table readers, payload parsing and sinks."""
