"""Storage layer: partitioned Parquet tables and their layout under the warehouse root."""
