"""Readers and writers: Parquet tables, delivered text files, graph JSON Lines, text."""
