"""Storage for pipeline results: Parquet tables, warehouse layers and scratch space."""
