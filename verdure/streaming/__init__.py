"""Restartable file-stream jobs."""
