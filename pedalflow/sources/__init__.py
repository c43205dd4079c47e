"""Readers: stored tables, trip archives, feed documents and status messages."""
