"""Readers and writers for CSV files, country boundaries, stored tables and warehouse targets."""
