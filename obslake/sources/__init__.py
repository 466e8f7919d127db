"""Readers and writers: stored tables, the message topic, the provider."""
