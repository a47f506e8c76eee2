"""Table storage: immutable Parquet directories, published by writing a small version file."""
