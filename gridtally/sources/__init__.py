"""Readers and writers: input tables, export folders, datasets, results and stored tables."""
