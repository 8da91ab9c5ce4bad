"""Data-parallel training.

All folds, candidates and ensemble members in a job are trained together: a single pass over the samples aggregates
the gradient, curvature and validation metrics of every model. Only these aggregates leave the executors.
"""
