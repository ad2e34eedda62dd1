"""Batch jobs that load, build and maintain a warehouse."""
