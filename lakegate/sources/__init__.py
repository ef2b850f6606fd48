"""Readers and writers: record tables, raw and zone files, JDBC."""
