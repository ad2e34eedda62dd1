"""Readers and writers for datasets, JSON Lines landing folders and the warehouse's Parquet tables."""
