"""Writers: Parquet folders, partitioned folders and catalog tables."""
