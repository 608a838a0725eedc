"""Readers and writers: typed tables, CSV files and delivered CSV lines."""
