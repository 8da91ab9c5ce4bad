"""Structured Streaming jobs that incrementally update stored tables.

Late data is always processed, so no watermarks are used. Each job checkpoints to its results folder and can be
stopped and restarted at any time.
"""
