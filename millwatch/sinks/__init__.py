"""Sinks for warehouse results: file exports and the chat webhook."""
