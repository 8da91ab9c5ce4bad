"""Readers and writers: input tables, delivered files, saved networks and stored results."""
