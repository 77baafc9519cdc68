"""Readers and writers for the feeds and published datasets."""
