"""Data sources and sinks: Parquet inputs, topics, warehouses and shared working directories."""
