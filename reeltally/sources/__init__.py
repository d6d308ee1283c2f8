"""Table I/O: CSV and Parquet inputs, scratch storage and incrementally updated tables."""
