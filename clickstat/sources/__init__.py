"""Readers for event tables, topic records and stored results."""
