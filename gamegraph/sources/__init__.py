"""Read and write Parquet tables, JSON-lines files and versioned tables."""
