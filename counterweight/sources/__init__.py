"""Data sources and sinks: input tables, CSV files, output folders and scratch storage."""
