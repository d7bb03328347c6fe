"""Readers and writers for recordings, fetched pages, saved models and stored tables."""
