"""Readers and writers of stored tables and flatteners of landed payloads."""
