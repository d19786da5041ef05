"""Data sources: devices, topics, files and captured tables."""
