"""End-to-end jobs that take DataFrames, write results and quarantined rows to a ``ResultStore``, and return a DataFrame."""
