"""Readers: Parquet tables, CSV, JSON Lines, text logs, topics and polled ranges."""
