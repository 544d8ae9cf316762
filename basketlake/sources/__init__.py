"""Readers and writers for input tables, partitioned folders and their catalog entries."""
