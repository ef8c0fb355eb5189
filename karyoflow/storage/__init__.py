"""Shared storage: file operations, scratch space and incrementally updated Parquet tables."""
