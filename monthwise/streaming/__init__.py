"""Structured Streaming jobs that keep the archive, the delivery status and the long dataset current."""
