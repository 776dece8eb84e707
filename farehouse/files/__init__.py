"""Shared file system utilities: scratch directories and batched Parquet tables."""
