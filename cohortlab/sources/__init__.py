"""I/O for input tables, log files, job outputs and persisted state."""
