"""Readers: lake tables by path, raw day folders, and stream sources."""
