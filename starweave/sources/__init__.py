"""Readers and writers of raw and staged CSV files and file listings."""
