"""DataFrame-to-DataFrame transformations. Operators do not write results; the jobs in ``plans`` do."""
