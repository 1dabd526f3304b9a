"""Readers and writers for landed tables, landing files, manifests and histories."""
