"""Small NumPy helpers that run inside Spark tasks, one image at a time."""
