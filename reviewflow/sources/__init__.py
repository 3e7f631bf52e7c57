"""Readers and writers: tables, landing files, topics, catalog tables, event logs."""
