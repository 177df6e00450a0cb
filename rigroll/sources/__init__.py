"""Readers and writers: project tables, the landing folder, output datasets."""
