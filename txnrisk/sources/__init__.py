"""I/O for tables, CSV feeds, job outputs and the shared scratch directory."""
