"""Readers and writers for tables, vector files, worker logs and saved models."""
