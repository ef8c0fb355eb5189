"""Writers for sorted text and Parquet tables. Existing output is never overwritten."""
