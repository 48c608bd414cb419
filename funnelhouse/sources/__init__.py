"""I/O for raw feeds, incoming CSV files, stored tables and shared scratch storage."""
