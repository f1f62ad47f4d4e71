"""Readers and sinks: files, databases, topics, stored tables and the shared scratch folder."""
