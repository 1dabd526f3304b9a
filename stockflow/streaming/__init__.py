"""Incremental staging of arriving landing files and manifest lines."""
