"""I/O for landing zone files, stored tables and shared scratch space."""
