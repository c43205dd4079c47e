"""Structured Streaming jobs between the message topic and the station history."""
