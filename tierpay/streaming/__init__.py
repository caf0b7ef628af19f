"""Structured Streaming jobs that update tables as new fact data arrives."""
