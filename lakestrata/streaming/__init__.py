"""Structured Streaming jobs that keep Raw, Silver and Gold current as record files arrive."""
