"""I/O for input tables, published results and intermediate data in shared storage."""
