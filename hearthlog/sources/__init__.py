"""I/O for input tables, CSV export files, committed tables and scratch storage."""
