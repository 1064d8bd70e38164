"""Readers that load stored tables, CSV files, web pages and JSON feeds into typed DataFrames."""
