"""Readers and writers for review files, topics, tables, databases and saved models."""
