"""Structured Streaming jobs. Each persists its state in a folder and can be stopped and restarted."""
