"""Table I/O for raw data directories, scratch storage and the warehouse."""
