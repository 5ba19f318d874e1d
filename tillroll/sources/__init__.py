"""Readers for the store's tables, and writers for CSV files and versioned tables."""
