"""Readers and writers: Raw zone folders, the text feed, CSV, and published tables."""
